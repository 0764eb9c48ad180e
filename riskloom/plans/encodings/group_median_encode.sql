-- Every payment with its payer's median payment.
WITH payments AS (
    SELECT
        sk_id_prev,
        sk_id_curr,
        num_instalment_number,
        if(isnan(amt_payment), NULL, amt_payment) AS amt_payment
    FROM installments_payments
),
medians AS (SELECT sk_id_curr, median(amt_payment) AS group_median FROM payments GROUP BY ALL)
SELECT * FROM payments LEFT JOIN medians USING (sk_id_curr)
