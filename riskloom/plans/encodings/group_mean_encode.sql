-- Every payment with its payer's mean instalment.
WITH payments AS (
    SELECT
        sk_id_prev,
        sk_id_curr,
        num_instalment_number,
        if(isnan(amt_instalment), NULL, amt_instalment) AS amt_instalment
    FROM installments_payments
)
SELECT
    *,
    avg(amt_instalment) FILTER (sk_id_curr IS NOT NULL) OVER (PARTITION BY sk_id_curr)
        AS group_mean,
    if(isnan(amt_instalment / group_mean), NULL, amt_instalment / group_mean) AS ratio_to_mean
FROM payments
