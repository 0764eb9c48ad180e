-- All ten exact statistics of two payment columns per loan.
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
)
SELECT
    sk_id_prev,
    min(amt_payment)::DOUBLE AS loan_amt_payment_min,
    max(amt_payment)::DOUBLE AS loan_amt_payment_max,
    avg(amt_payment) AS loan_amt_payment_mean,
    coalesce(sum(amt_payment), 0)::DOUBLE AS loan_amt_payment_sum,
    var_samp(amt_payment) AS loan_amt_payment_var,
    stddev_samp(amt_payment) AS loan_amt_payment_std,
    count(*) AS loan_amt_payment_size,
    count(amt_payment) AS loan_amt_payment_count,
    median(amt_payment) AS loan_amt_payment_median,
    count(DISTINCT amt_payment) AS loan_amt_payment_nunique,
    min(days_entry_payment)::DOUBLE AS loan_days_entry_payment_min,
    max(days_entry_payment)::DOUBLE AS loan_days_entry_payment_max,
    avg(days_entry_payment) AS loan_days_entry_payment_mean,
    coalesce(sum(days_entry_payment), 0)::DOUBLE AS loan_days_entry_payment_sum,
    var_samp(days_entry_payment) AS loan_days_entry_payment_var,
    stddev_samp(days_entry_payment) AS loan_days_entry_payment_std,
    count(*) AS loan_days_entry_payment_size,
    count(days_entry_payment) AS loan_days_entry_payment_count,
    median(days_entry_payment) AS loan_days_entry_payment_median,
    count(DISTINCT days_entry_payment) AS loan_days_entry_payment_nunique
FROM payments
GROUP BY sk_id_prev
