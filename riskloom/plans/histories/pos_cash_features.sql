-- Monthly arrears per applicant.
WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
kept AS (FROM applications WHERE code_gender IS DISTINCT FROM 'XNA'),
summary AS (
    SELECT
        sk_id_curr,
        max(months_balance)::DOUBLE AS pos_months_balance_max,
        avg(months_balance) AS pos_months_balance_mean,
        count(*) AS pos_months_balance_size,
        max(sk_dpd)::DOUBLE AS pos_sk_dpd_max,
        avg(sk_dpd) AS pos_sk_dpd_mean,
        max(sk_dpd_def)::DOUBLE AS pos_sk_dpd_def_max,
        avg(sk_dpd_def) AS pos_sk_dpd_def_mean,
        count(*) AS pos_count
    FROM pos_cash_balance
    GROUP BY sk_id_curr
)
SELECT * FROM (SELECT split, sk_id_curr FROM kept) LEFT JOIN summary USING (sk_id_curr)
