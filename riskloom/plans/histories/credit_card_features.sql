-- Card statistics per applicant.
WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
kept AS (FROM applications WHERE code_gender IS DISTINCT FROM 'XNA'),
cards AS (
    SELECT
        sk_id_curr,
        months_balance,
        cnt_drawings,
        sk_dpd,
        if(isnan(COLUMNS('^((amt).*)')), NULL, COLUMNS('^((amt).*)')) AS "\1"
    FROM credit_card_balance
),
summary AS (
    SELECT
        sk_id_curr,
        min(months_balance)::DOUBLE AS cc_months_balance_min,
        max(months_balance)::DOUBLE AS cc_months_balance_max,
        avg(months_balance) AS cc_months_balance_mean,
        coalesce(sum(months_balance), 0)::DOUBLE AS cc_months_balance_sum,
        var_samp(months_balance) AS cc_months_balance_var,
        min(amt_balance)::DOUBLE AS cc_amt_balance_min,
        max(amt_balance)::DOUBLE AS cc_amt_balance_max,
        avg(amt_balance) AS cc_amt_balance_mean,
        coalesce(sum(amt_balance), 0)::DOUBLE AS cc_amt_balance_sum,
        var_samp(amt_balance) AS cc_amt_balance_var,
        min(amt_credit_limit)::DOUBLE AS cc_amt_credit_limit_min,
        max(amt_credit_limit)::DOUBLE AS cc_amt_credit_limit_max,
        avg(amt_credit_limit) AS cc_amt_credit_limit_mean,
        coalesce(sum(amt_credit_limit), 0)::DOUBLE AS cc_amt_credit_limit_sum,
        var_samp(amt_credit_limit) AS cc_amt_credit_limit_var,
        min(amt_drawings)::DOUBLE AS cc_amt_drawings_min,
        max(amt_drawings)::DOUBLE AS cc_amt_drawings_max,
        avg(amt_drawings) AS cc_amt_drawings_mean,
        coalesce(sum(amt_drawings), 0)::DOUBLE AS cc_amt_drawings_sum,
        var_samp(amt_drawings) AS cc_amt_drawings_var,
        min(amt_payment_total)::DOUBLE AS cc_amt_payment_total_min,
        max(amt_payment_total)::DOUBLE AS cc_amt_payment_total_max,
        avg(amt_payment_total) AS cc_amt_payment_total_mean,
        coalesce(sum(amt_payment_total), 0)::DOUBLE AS cc_amt_payment_total_sum,
        var_samp(amt_payment_total) AS cc_amt_payment_total_var,
        min(cnt_drawings)::DOUBLE AS cc_cnt_drawings_min,
        max(cnt_drawings)::DOUBLE AS cc_cnt_drawings_max,
        avg(cnt_drawings) AS cc_cnt_drawings_mean,
        coalesce(sum(cnt_drawings), 0)::DOUBLE AS cc_cnt_drawings_sum,
        var_samp(cnt_drawings) AS cc_cnt_drawings_var,
        min(sk_dpd)::DOUBLE AS cc_sk_dpd_min,
        max(sk_dpd)::DOUBLE AS cc_sk_dpd_max,
        avg(sk_dpd) AS cc_sk_dpd_mean,
        coalesce(sum(sk_dpd), 0)::DOUBLE AS cc_sk_dpd_sum,
        var_samp(sk_dpd) AS cc_sk_dpd_var,
        count(*) AS cc_count
    FROM cards
    GROUP BY sk_id_curr
)
SELECT * FROM (SELECT split, sk_id_curr FROM kept) LEFT JOIN summary USING (sk_id_curr)
