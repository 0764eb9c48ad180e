-- Headline columns of the lean pooled matrix.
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
earlier AS (
    SELECT
        sk_id_curr,
        name_contract_status,
        hour_appr_process_start,
        days_decision,
        if(isnan(COLUMNS('^((amt|rate|cnt).*)')), NULL, COLUMNS('^((amt|rate|cnt).*)')) AS "\1",
        if(isnan(amt_application / amt_credit), NULL, amt_application / amt_credit)
            AS app_credit_perc
    FROM previous_application
),
known AS (
    SELECT
        sk_id_prev,
        sk_id_curr,
        if(isnan(COLUMNS('^((amt|days|num).*)')), NULL, COLUMNS('^((amt|days|num).*)')) AS "\1"
    FROM installments_payments
),
payments AS (
    SELECT
        *,
        if(isnan(amt_payment / amt_instalment), NULL, amt_payment / amt_instalment) AS payment_perc,
        amt_instalment - amt_payment AS payment_diff,
        greatest(days_entry_payment - days_instalment, 0) AS dpd,
        greatest(days_instalment - days_entry_payment, 0) AS dbd
    FROM known
),
cards AS (
    SELECT
        sk_id_curr,
        months_balance,
        cnt_drawings,
        sk_dpd,
        if(isnan(COLUMNS('^((amt).*)')), NULL, COLUMNS('^((amt).*)')) AS "\1"
    FROM credit_card_balance
),
own AS (
    SELECT
        split,
        sk_id_curr,
        target
    FROM kept
),
buro_summary AS (
    SELECT
        sk_id_curr,
        var_samp(days_credit) AS buro_days_credit_var,
        coalesce(sum(amt_credit_sum), 0)::DOUBLE AS buro_amt_credit_sum_sum,
        min(months_balance_min)::DOUBLE AS buro_months_balance_min_min,
        max(months_balance_max)::DOUBLE AS buro_months_balance_max_max,
        avg(months_balance_size) AS buro_months_balance_size_mean
    FROM credits
    GROUP BY sk_id_curr
),
active_summary AS (
    SELECT
        sk_id_curr,
        coalesce(sum(amt_credit_sum_debt), 0)::DOUBLE AS active_amt_credit_sum_debt_sum,
        coalesce(sum(months_balance_size), 0)::DOUBLE AS active_months_balance_size_sum
    FROM credits
    WHERE credit_active = 'Active'
    GROUP BY sk_id_curr
),
closed_summary AS (
    SELECT
        sk_id_curr,
        avg(days_credit) AS closed_days_credit_mean,
        max(amt_annuity)::DOUBLE AS closed_amt_annuity_max
    FROM credits
    WHERE credit_active = 'Closed'
    GROUP BY sk_id_curr
),
prev_summary AS (
    SELECT
        sk_id_curr,
        max(app_credit_perc)::DOUBLE AS prev_app_credit_perc_max,
        nullif(avg(app_credit_perc), 'NaN'::DOUBLE) AS prev_app_credit_perc_mean,
        coalesce(sum(cnt_payment), 0)::DOUBLE AS prev_cnt_payment_sum
    FROM earlier
    GROUP BY sk_id_curr
),
approved_summary AS (
    SELECT
        sk_id_curr,
        max(amt_annuity)::DOUBLE AS approved_amt_annuity_max,
        avg(amt_credit) AS approved_amt_credit_mean
    FROM earlier
    WHERE name_contract_status = 'Approved'
    GROUP BY sk_id_curr
),
refused_summary AS (
    SELECT
        sk_id_curr,
        avg(amt_application) AS refused_amt_application_mean,
        max(days_decision)::DOUBLE AS refused_days_decision_max
    FROM earlier
    WHERE name_contract_status = 'Refused'
    GROUP BY sk_id_curr
),
pos_summary AS (
    SELECT
        sk_id_curr,
        count(*) AS pos_months_balance_size,
        max(sk_dpd)::DOUBLE AS pos_sk_dpd_max,
        count(*) AS pos_count
    FROM pos_cash_balance
    GROUP BY sk_id_curr
),
instal_summary AS (
    SELECT
        sk_id_curr,
        count(DISTINCT num_instalment_version) AS instal_num_instalment_version_nunique,
        max(dpd)::DOUBLE AS instal_dpd_max,
        avg(dpd) AS instal_dpd_mean,
        coalesce(sum(dpd), 0)::DOUBLE AS instal_dpd_sum,
        max(dbd)::DOUBLE AS instal_dbd_max,
        avg(dbd) AS instal_dbd_mean,
        coalesce(sum(dbd), 0)::DOUBLE AS instal_dbd_sum,
        nullif(avg(payment_perc), 'NaN'::DOUBLE) AS instal_payment_perc_mean,
        CASE WHEN NOT bool_or(isinf(payment_perc))
            THEN var_samp(payment_perc) FILTER (isfinite(payment_perc)) END
            AS instal_payment_perc_var,
        avg(payment_diff) AS instal_payment_diff_mean,
        var_samp(payment_diff) AS instal_payment_diff_var,
        max(amt_instalment)::DOUBLE AS instal_amt_instalment_max,
        avg(amt_instalment) AS instal_amt_instalment_mean,
        coalesce(sum(amt_instalment), 0)::DOUBLE AS instal_amt_instalment_sum,
        min(amt_payment)::DOUBLE AS instal_amt_payment_min,
        max(amt_payment)::DOUBLE AS instal_amt_payment_max,
        avg(amt_payment) AS instal_amt_payment_mean,
        coalesce(sum(amt_payment), 0)::DOUBLE AS instal_amt_payment_sum,
        max(days_entry_payment)::DOUBLE AS instal_days_entry_payment_max,
        avg(days_entry_payment) AS instal_days_entry_payment_mean,
        coalesce(sum(days_entry_payment), 0)::DOUBLE AS instal_days_entry_payment_sum,
        count(*) AS instal_count
    FROM payments
    GROUP BY sk_id_curr
),
cc_summary AS (
    SELECT
        sk_id_curr,
        avg(amt_balance) AS cc_amt_balance_mean,
        var_samp(amt_balance) AS cc_amt_balance_var,
        coalesce(sum(amt_drawings), 0)::DOUBLE AS cc_amt_drawings_sum,
        count(*) AS cc_count
    FROM cards
    GROUP BY sk_id_curr
)
SELECT *
FROM own
LEFT JOIN buro_summary USING (sk_id_curr)
LEFT JOIN active_summary USING (sk_id_curr)
LEFT JOIN closed_summary USING (sk_id_curr)
LEFT JOIN prev_summary USING (sk_id_curr)
LEFT JOIN approved_summary USING (sk_id_curr)
LEFT JOIN refused_summary USING (sk_id_curr)
LEFT JOIN pos_summary USING (sk_id_curr)
LEFT JOIN instal_summary USING (sk_id_curr)
LEFT JOIN cc_summary USING (sk_id_curr)
