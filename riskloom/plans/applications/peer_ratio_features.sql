-- Each amount over its mean in the application's split and category.
WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
kept AS (FROM applications WHERE code_gender IS DISTINCT FROM 'XNA'),
clean AS (
    SELECT * REPLACE (
        if(isnan(amt_credit), NULL, amt_credit) AS amt_credit,
        if(isnan(amt_annuity), NULL, amt_annuity) AS amt_annuity,
        if(isnan(amt_income_total), NULL, amt_income_total) AS amt_income_total,
        if(isnan(amt_goods_price), NULL, amt_goods_price) AS amt_goods_price
    )
    FROM kept
)
SELECT
    split,
    sk_id_curr,
    CASE WHEN code_gender IS NOT NULL
        THEN nullif(amt_credit / avg(amt_credit) OVER w1, 'NaN'::DOUBLE) END
        AS code_gender_amt_credit_ratio,
    CASE WHEN flag_own_car IS NOT NULL
        THEN nullif(amt_credit / avg(amt_credit) OVER w2, 'NaN'::DOUBLE) END
        AS flag_own_car_amt_credit_ratio,
    CASE WHEN flag_own_realty IS NOT NULL
        THEN nullif(amt_credit / avg(amt_credit) OVER w3, 'NaN'::DOUBLE) END
        AS flag_own_realty_amt_credit_ratio,
    CASE WHEN name_income_type IS NOT NULL
        THEN nullif(amt_credit / avg(amt_credit) OVER w4, 'NaN'::DOUBLE) END
        AS name_income_type_amt_credit_ratio,
    CASE WHEN name_education_type IS NOT NULL
        THEN nullif(amt_credit / avg(amt_credit) OVER w5, 'NaN'::DOUBLE) END
        AS name_education_type_amt_credit_ratio,
    CASE WHEN name_family_status IS NOT NULL
        THEN nullif(amt_credit / avg(amt_credit) OVER w6, 'NaN'::DOUBLE) END
        AS name_family_status_amt_credit_ratio,
    CASE WHEN occupation_type IS NOT NULL
        THEN nullif(amt_credit / avg(amt_credit) OVER w7, 'NaN'::DOUBLE) END
        AS occupation_type_amt_credit_ratio,
    CASE WHEN code_gender IS NOT NULL
        THEN nullif(amt_annuity / avg(amt_annuity) OVER w1, 'NaN'::DOUBLE) END
        AS code_gender_amt_annuity_ratio,
    CASE WHEN flag_own_car IS NOT NULL
        THEN nullif(amt_annuity / avg(amt_annuity) OVER w2, 'NaN'::DOUBLE) END
        AS flag_own_car_amt_annuity_ratio,
    CASE WHEN flag_own_realty IS NOT NULL
        THEN nullif(amt_annuity / avg(amt_annuity) OVER w3, 'NaN'::DOUBLE) END
        AS flag_own_realty_amt_annuity_ratio,
    CASE WHEN name_income_type IS NOT NULL
        THEN nullif(amt_annuity / avg(amt_annuity) OVER w4, 'NaN'::DOUBLE) END
        AS name_income_type_amt_annuity_ratio,
    CASE WHEN name_education_type IS NOT NULL
        THEN nullif(amt_annuity / avg(amt_annuity) OVER w5, 'NaN'::DOUBLE) END
        AS name_education_type_amt_annuity_ratio,
    CASE WHEN name_family_status IS NOT NULL
        THEN nullif(amt_annuity / avg(amt_annuity) OVER w6, 'NaN'::DOUBLE) END
        AS name_family_status_amt_annuity_ratio,
    CASE WHEN occupation_type IS NOT NULL
        THEN nullif(amt_annuity / avg(amt_annuity) OVER w7, 'NaN'::DOUBLE) END
        AS occupation_type_amt_annuity_ratio,
    CASE WHEN code_gender IS NOT NULL
        THEN nullif(amt_income_total / avg(amt_income_total) OVER w1, 'NaN'::DOUBLE) END
        AS code_gender_amt_income_total_ratio,
    CASE WHEN flag_own_car IS NOT NULL
        THEN nullif(amt_income_total / avg(amt_income_total) OVER w2, 'NaN'::DOUBLE) END
        AS flag_own_car_amt_income_total_ratio,
    CASE WHEN flag_own_realty IS NOT NULL
        THEN nullif(amt_income_total / avg(amt_income_total) OVER w3, 'NaN'::DOUBLE) END
        AS flag_own_realty_amt_income_total_ratio,
    CASE WHEN name_income_type IS NOT NULL
        THEN nullif(amt_income_total / avg(amt_income_total) OVER w4, 'NaN'::DOUBLE) END
        AS name_income_type_amt_income_total_ratio,
    CASE WHEN name_education_type IS NOT NULL
        THEN nullif(amt_income_total / avg(amt_income_total) OVER w5, 'NaN'::DOUBLE) END
        AS name_education_type_amt_income_total_ratio,
    CASE WHEN name_family_status IS NOT NULL
        THEN nullif(amt_income_total / avg(amt_income_total) OVER w6, 'NaN'::DOUBLE) END
        AS name_family_status_amt_income_total_ratio,
    CASE WHEN occupation_type IS NOT NULL
        THEN nullif(amt_income_total / avg(amt_income_total) OVER w7, 'NaN'::DOUBLE) END
        AS occupation_type_amt_income_total_ratio,
    CASE WHEN code_gender IS NOT NULL
        THEN nullif(amt_goods_price / avg(amt_goods_price) OVER w1, 'NaN'::DOUBLE) END
        AS code_gender_amt_goods_price_ratio,
    CASE WHEN flag_own_car IS NOT NULL
        THEN nullif(amt_goods_price / avg(amt_goods_price) OVER w2, 'NaN'::DOUBLE) END
        AS flag_own_car_amt_goods_price_ratio,
    CASE WHEN flag_own_realty IS NOT NULL
        THEN nullif(amt_goods_price / avg(amt_goods_price) OVER w3, 'NaN'::DOUBLE) END
        AS flag_own_realty_amt_goods_price_ratio,
    CASE WHEN name_income_type IS NOT NULL
        THEN nullif(amt_goods_price / avg(amt_goods_price) OVER w4, 'NaN'::DOUBLE) END
        AS name_income_type_amt_goods_price_ratio,
    CASE WHEN name_education_type IS NOT NULL
        THEN nullif(amt_goods_price / avg(amt_goods_price) OVER w5, 'NaN'::DOUBLE) END
        AS name_education_type_amt_goods_price_ratio,
    CASE WHEN name_family_status IS NOT NULL
        THEN nullif(amt_goods_price / avg(amt_goods_price) OVER w6, 'NaN'::DOUBLE) END
        AS name_family_status_amt_goods_price_ratio,
    CASE WHEN occupation_type IS NOT NULL
        THEN nullif(amt_goods_price / avg(amt_goods_price) OVER w7, 'NaN'::DOUBLE) END
        AS occupation_type_amt_goods_price_ratio
FROM clean
WINDOW
    w1 AS (PARTITION BY split, code_gender),
    w2 AS (PARTITION BY split, flag_own_car),
    w3 AS (PARTITION BY split, flag_own_realty),
    w4 AS (PARTITION BY split, name_income_type),
    w5 AS (PARTITION BY split, name_education_type),
    w6 AS (PARTITION BY split, name_family_status),
    w7 AS (PARTITION BY split, occupation_type)
