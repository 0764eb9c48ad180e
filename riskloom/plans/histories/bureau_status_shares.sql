-- Each status's mean share over a borrower's reported credits.
WITH levels AS (
    SELECT list(status) AS levels FROM (SELECT status FROM bureau_balance UNION SELECT NULL)
),
months AS (
    SELECT sk_id_bureau, status AS reported, unnest((FROM levels)) AS level FROM bureau_balance
),
per_credit AS (
    SELECT sk_id_bureau, level, avg((reported IS NOT DISTINCT FROM level)::INT) AS share
    FROM months
    GROUP BY sk_id_bureau, level
)
SELECT sk_id_curr, level AS status, count(*) AS credit_count, avg(share) AS share
FROM bureau JOIN per_credit USING (sk_id_bureau)
GROUP BY sk_id_curr, level
