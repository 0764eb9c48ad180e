-- Train's amount statistics for each category of each test application.
WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
cells AS (
    SELECT
        split,
        sk_id_curr,
        column_name,
        category,
        if(isnan(amt_credit), NULL, amt_credit) AS amt_credit,
        if(isnan(amt_annuity), NULL, amt_annuity) AS amt_annuity,
        if(isnan(amt_income_total), NULL, amt_income_total) AS amt_income_total,
        if(isnan(amt_goods_price), NULL, amt_goods_price) AS amt_goods_price
    FROM applications UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        code_gender,
        flag_own_car,
        flag_own_realty,
        name_income_type,
        name_education_type,
        name_family_status,
        occupation_type
    ))
),
fitted AS (
    SELECT
        column_name,
        category,
        coalesce(avg(amt_credit), -999) AS amt_credit_mean,
        coalesce(sum(amt_credit), 0)::DOUBLE AS amt_credit_sum,
        count(amt_credit) AS amt_credit_count,
        coalesce(stddev_samp(amt_credit), -999) AS amt_credit_std,
        coalesce(var_samp(amt_credit), -999) AS amt_credit_var,
        coalesce(max(amt_credit)::DOUBLE, -999) AS amt_credit_max,
        coalesce(min(amt_credit)::DOUBLE, -999) AS amt_credit_min,
        coalesce(median(amt_credit), -999) AS amt_credit_median,
        coalesce(avg(amt_annuity), -999) AS amt_annuity_mean,
        coalesce(sum(amt_annuity), 0)::DOUBLE AS amt_annuity_sum,
        count(amt_annuity) AS amt_annuity_count,
        coalesce(stddev_samp(amt_annuity), -999) AS amt_annuity_std,
        coalesce(var_samp(amt_annuity), -999) AS amt_annuity_var,
        coalesce(max(amt_annuity)::DOUBLE, -999) AS amt_annuity_max,
        coalesce(min(amt_annuity)::DOUBLE, -999) AS amt_annuity_min,
        coalesce(median(amt_annuity), -999) AS amt_annuity_median,
        coalesce(avg(amt_income_total), -999) AS amt_income_total_mean,
        coalesce(sum(amt_income_total), 0)::DOUBLE AS amt_income_total_sum,
        count(amt_income_total) AS amt_income_total_count,
        coalesce(stddev_samp(amt_income_total), -999) AS amt_income_total_std,
        coalesce(var_samp(amt_income_total), -999) AS amt_income_total_var,
        coalesce(max(amt_income_total)::DOUBLE, -999) AS amt_income_total_max,
        coalesce(min(amt_income_total)::DOUBLE, -999) AS amt_income_total_min,
        coalesce(median(amt_income_total), -999) AS amt_income_total_median,
        coalesce(avg(amt_goods_price), -999) AS amt_goods_price_mean,
        coalesce(sum(amt_goods_price), 0)::DOUBLE AS amt_goods_price_sum,
        count(amt_goods_price) AS amt_goods_price_count,
        coalesce(stddev_samp(amt_goods_price), -999) AS amt_goods_price_std,
        coalesce(var_samp(amt_goods_price), -999) AS amt_goods_price_var,
        coalesce(max(amt_goods_price)::DOUBLE, -999) AS amt_goods_price_max,
        coalesce(min(amt_goods_price)::DOUBLE, -999) AS amt_goods_price_min,
        coalesce(median(amt_goods_price), -999) AS amt_goods_price_median
    FROM cells
    WHERE split = 'train'
    GROUP BY column_name, category
)
SELECT *
FROM (SELECT sk_id_curr, column_name, category FROM cells WHERE split = 'test')
LEFT JOIN fitted USING (column_name, category)
