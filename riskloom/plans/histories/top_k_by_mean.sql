-- All months of the 40 borrowers with the highest mean days past due.
WITH ranked AS (
    SELECT
        row_number() OVER (ORDER BY avg(sk_dpd) DESC, sk_id_curr)::INT AS rank,
        sk_id_curr,
        avg(sk_dpd) AS mean_dpd
    FROM pos_cash_balance
    WHERE sk_id_curr IS NOT NULL AND sk_dpd IS NOT NULL
    GROUP BY sk_id_curr
)
SELECT rank, sk_id_curr, mean_dpd, sk_id_prev, months_balance, sk_dpd
FROM ranked JOIN pos_cash_balance USING (sk_id_curr)
WHERE rank <= 40
