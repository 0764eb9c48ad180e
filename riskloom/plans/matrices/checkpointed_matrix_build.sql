-- A column of each part of the staged matrix.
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
        target,
        len(list_filter([ext_source_1, ext_source_2, ext_source_3], lambda x: NOT isnan(x)))::INT
            AS sources_count_na,
        list_filter([own_car_age / nullif(days_employed, 365243)], lambda x: NOT isnan(x))[1]
            AS new_car_to_employ_ratio
    FROM kept
),
buro_summary AS (
    SELECT
        sk_id_curr,
        avg(credit_active_int) AS buro_credit_active_int_mean,
        min(months_balance_min)::DOUBLE AS buro_months_balance_min_min
    FROM credits
    GROUP BY sk_id_curr
),
prev_summary AS (
    SELECT
        sk_id_curr,
        max(app_credit_perc)::DOUBLE AS prev_app_credit_perc_max
    FROM earlier
    GROUP BY sk_id_curr
),
pos_summary AS (
    SELECT
        sk_id_curr,
        count(*) AS pos_count
    FROM pos_cash_balance
    GROUP BY sk_id_curr
),
instal_summary AS (
    SELECT
        sk_id_curr,
        max(payment_perc)::DOUBLE AS instal_payment_perc_max
    FROM payments
    GROUP BY sk_id_curr
),
cc_summary AS (
    SELECT
        sk_id_curr,
        min(amt_balance)::DOUBLE AS cc_amt_balance_min
    FROM cards
    GROUP BY sk_id_curr
)
SELECT *
FROM own
LEFT JOIN buro_summary USING (sk_id_curr)
LEFT JOIN prev_summary USING (sk_id_curr)
LEFT JOIN pos_summary USING (sk_id_curr)
LEFT JOIN instal_summary USING (sk_id_curr)
LEFT JOIN cc_summary USING (sk_id_curr)
