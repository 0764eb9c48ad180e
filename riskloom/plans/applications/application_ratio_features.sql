-- The fourteen ratios of every kept application.
WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
kept AS (FROM applications WHERE code_gender IS DISTINCT FROM 'XNA'),
quotients AS (
    SELECT
        split,
        sk_id_curr,
        employed / days_birth AS new_days_employed_perc,
        amt_annuity / amt_credit AS new_payment_rate,
        amt_credit / amt_annuity AS new_credit_to_annuity_ratio,
        amt_credit / amt_goods_price AS new_credit_to_goods_ratio,
        amt_credit / amt_income_total AS new_credit_to_income_ratio,
        own_car_age / days_birth AS new_car_to_birth_ratio,
        own_car_age / employed AS new_car_to_employ_ratio,
        days_last_phone_change / days_birth AS new_phone_to_birth_ratio,
        days_last_phone_change / employed AS new_phone_to_birth_ratio_employer,
        amt_income_total / amt_credit AS new_income_credit_perc,
        amt_income_total / (1e0 + cnt_children) AS new_inc_per_chld,
        amt_income_total / cnt_fam_members AS new_income_per_person,
        amt_annuity / amt_income_total AS new_annuity_income_perc,
        amt_annuity / (1 + amt_income_total) AS new_annuity_to_income_ratio
    FROM (SELECT *, nullif(days_employed, 365243)::DOUBLE AS employed FROM kept)
)
SELECT split, sk_id_curr, if(isnan(COLUMNS('^((new).*)')), NULL, COLUMNS('^((new).*)')) AS "\1"
FROM quotients
