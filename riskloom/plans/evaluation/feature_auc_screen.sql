-- The AUC of every single feature, from rank sums.
WITH known AS (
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
of_bureau(sk_id_curr, buro_active_share) AS (
    SELECT sk_id_curr, avg((credit_active IS NOT DISTINCT FROM 'Active')::INT)
    FROM bureau
    GROUP BY sk_id_curr
),
of_previous_application(sk_id_curr, prev_refused_share) AS (
    SELECT sk_id_curr, avg((name_contract_status IS NOT DISTINCT FROM 'Refused')::INT)
    FROM previous_application
    GROUP BY sk_id_curr
),
of_pos_cash_balance(sk_id_curr, pos_sk_dpd_max) AS (
    SELECT sk_id_curr, max(sk_dpd)
    FROM pos_cash_balance
    GROUP BY sk_id_curr
),
of_payments(sk_id_curr, instal_dpd_max) AS (
    SELECT sk_id_curr, max(dpd)
    FROM payments
    GROUP BY sk_id_curr
),
of_credit_card_balance(sk_id_curr, cc_amt_balance_max) AS (
    SELECT sk_id_curr, max(if(isnan(amt_balance), NULL, amt_balance))
    FROM credit_card_balance
    GROUP BY sk_id_curr
),
features AS (
    SELECT * EXCLUDE (
        sk_id_curr,
        name_contract_type,
        code_gender,
        flag_own_car,
        flag_own_realty,
        name_income_type,
        name_education_type,
        name_family_status,
        occupation_type,
        organization_type
    ) REPLACE (nullif(days_employed, 365243) AS days_employed)
    FROM application_train
    LEFT JOIN of_bureau USING (sk_id_curr)
    LEFT JOIN of_previous_application USING (sk_id_curr)
    LEFT JOIN of_pos_cash_balance USING (sk_id_curr)
    LEFT JOIN of_payments USING (sk_id_curr)
    LEFT JOIN of_credit_card_balance USING (sk_id_curr)
),
scores AS (
    FROM features UNPIVOT INCLUDE NULLS (score FOR feature IN (COLUMNS(* EXCLUDE target)))
),
expected AS (SELECT DISTINCT feature FROM scores),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY feature ORDER BY score)
            + (count(*) OVER (PARTITION BY feature, score) - 1) / 2 AS mid_rank
    FROM scores
    WHERE NOT isnan(score)
)
SELECT
    feature,
    count(*) FILTER (target = 1) AS positives,
    count(*) FILTER (target = 0) AS negatives,
    (sum(mid_rank) FILTER (target = 1) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM expected LEFT JOIN ranked USING (feature)
GROUP BY feature
