-- Outside credits per applicant: all, active and closed.
WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
kept AS (FROM applications WHERE code_gender IS DISTINCT FROM 'XNA'),
months AS (
    SELECT
        sk_id_bureau,
        min(months_balance) AS months_balance_min,
        max(months_balance) AS months_balance_max,
        count(*) AS months_balance_size
    FROM bureau_balance
    GROUP BY sk_id_bureau
),
credits AS (
    SELECT
        COLUMNS(lambda name: NOT regexp_matches(name, '^(amt|days)_')),
        if(isnan(COLUMNS('^((amt|days).*)')), NULL, COLUMNS('^((amt|days).*)')) AS "\1",
        (credit_active IS NOT DISTINCT FROM 'Active')::INT AS credit_active_int
    FROM bureau LEFT JOIN months USING (sk_id_bureau)
),
segments(prefix, status) AS (
    VALUES ('buro', NULL), ('active', 'Active'), ('closed', 'Closed')
),
summary AS (
    SELECT
        sk_id_curr,
        prefix,
        min(days_credit)::DOUBLE AS days_credit_min,
        max(days_credit)::DOUBLE AS days_credit_max,
        avg(days_credit) AS days_credit_mean,
        var_samp(days_credit) AS days_credit_var,
        min(days_credit_enddate)::DOUBLE AS days_credit_enddate_min,
        max(days_credit_enddate)::DOUBLE AS days_credit_enddate_max,
        avg(days_credit_enddate) AS days_credit_enddate_mean,
        avg(days_credit_update) AS days_credit_update_mean,
        max(credit_day_overdue)::DOUBLE AS credit_day_overdue_max,
        avg(credit_day_overdue) AS credit_day_overdue_mean,
        avg(amt_credit_max_overdue) AS amt_credit_max_overdue_mean,
        max(amt_credit_sum)::DOUBLE AS amt_credit_sum_max,
        avg(amt_credit_sum) AS amt_credit_sum_mean,
        coalesce(sum(amt_credit_sum), 0)::DOUBLE AS amt_credit_sum_sum,
        max(amt_credit_sum_debt)::DOUBLE AS amt_credit_sum_debt_max,
        avg(amt_credit_sum_debt) AS amt_credit_sum_debt_mean,
        coalesce(sum(amt_credit_sum_debt), 0)::DOUBLE AS amt_credit_sum_debt_sum,
        avg(amt_credit_sum_overdue) AS amt_credit_sum_overdue_mean,
        avg(amt_credit_sum_limit) AS amt_credit_sum_limit_mean,
        coalesce(sum(amt_credit_sum_limit), 0)::DOUBLE AS amt_credit_sum_limit_sum,
        max(amt_annuity)::DOUBLE AS amt_annuity_max,
        avg(amt_annuity) AS amt_annuity_mean,
        coalesce(sum(cnt_credit_prolong), 0)::DOUBLE AS cnt_credit_prolong_sum,
        min(months_balance_min)::DOUBLE AS months_balance_min_min,
        max(months_balance_max)::DOUBLE AS months_balance_max_max,
        avg(months_balance_size) AS months_balance_size_mean,
        coalesce(sum(months_balance_size), 0)::DOUBLE AS months_balance_size_sum,
        avg(credit_active_int) AS credit_active_int_mean
    FROM credits JOIN segments ON status IS NULL OR status = credit_active
    GROUP BY sk_id_curr, prefix
)
SELECT *
FROM (SELECT split, sk_id_curr, unnest(['buro', 'active', 'closed']) AS prefix FROM kept)
LEFT JOIN summary USING (sk_id_curr, prefix)
