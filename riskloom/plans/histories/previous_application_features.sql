-- Earlier applications per applicant: all, approved and refused.
WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
kept AS (FROM applications WHERE code_gender IS DISTINCT FROM 'XNA'),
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
segments(prefix, status) AS (
    VALUES ('prev', NULL), ('approved', 'Approved'), ('refused', 'Refused')
),
summary AS (
    SELECT
        sk_id_curr,
        prefix,
        min(amt_annuity)::DOUBLE AS amt_annuity_min,
        max(amt_annuity)::DOUBLE AS amt_annuity_max,
        avg(amt_annuity) AS amt_annuity_mean,
        min(amt_application)::DOUBLE AS amt_application_min,
        max(amt_application)::DOUBLE AS amt_application_max,
        avg(amt_application) AS amt_application_mean,
        min(amt_credit)::DOUBLE AS amt_credit_min,
        max(amt_credit)::DOUBLE AS amt_credit_max,
        avg(amt_credit) AS amt_credit_mean,
        min(app_credit_perc)::DOUBLE AS app_credit_perc_min,
        max(app_credit_perc)::DOUBLE AS app_credit_perc_max,
        nullif(avg(app_credit_perc), 'NaN'::DOUBLE) AS app_credit_perc_mean,
        CASE WHEN NOT bool_or(isinf(app_credit_perc))
            THEN var_samp(app_credit_perc) FILTER (isfinite(app_credit_perc)) END
            AS app_credit_perc_var,
        min(amt_down_payment)::DOUBLE AS amt_down_payment_min,
        max(amt_down_payment)::DOUBLE AS amt_down_payment_max,
        avg(amt_down_payment) AS amt_down_payment_mean,
        min(amt_goods_price)::DOUBLE AS amt_goods_price_min,
        max(amt_goods_price)::DOUBLE AS amt_goods_price_max,
        avg(amt_goods_price) AS amt_goods_price_mean,
        min(hour_appr_process_start)::DOUBLE AS hour_appr_process_start_min,
        max(hour_appr_process_start)::DOUBLE AS hour_appr_process_start_max,
        avg(hour_appr_process_start) AS hour_appr_process_start_mean,
        min(rate_down_payment)::DOUBLE AS rate_down_payment_min,
        max(rate_down_payment)::DOUBLE AS rate_down_payment_max,
        avg(rate_down_payment) AS rate_down_payment_mean,
        min(days_decision)::DOUBLE AS days_decision_min,
        max(days_decision)::DOUBLE AS days_decision_max,
        avg(days_decision) AS days_decision_mean,
        avg(cnt_payment) AS cnt_payment_mean,
        coalesce(sum(cnt_payment), 0)::DOUBLE AS cnt_payment_sum
    FROM earlier JOIN segments ON status IS NULL OR status = name_contract_status
    GROUP BY sk_id_curr, prefix
)
SELECT *
FROM (SELECT split, sk_id_curr, unnest(['prev', 'approved', 'refused']) AS prefix FROM kept)
LEFT JOIN summary USING (sk_id_curr, prefix)
