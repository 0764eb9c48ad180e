-- Mean month, month count and status shares per credit.
WITH levels AS (SELECT list(DISTINCT status) FROM bureau_balance WHERE status IS NOT NULL),
months AS (SELECT sk_id_bureau, status, unnest((FROM levels)) AS level FROM bureau_balance)
SELECT sk_id_bureau, 'avg_buro_months_balance' AS feature, avg(months_balance) AS value
FROM bureau_balance
GROUP BY sk_id_bureau
UNION ALL
SELECT sk_id_bureau, 'avg_buro_buro_count', count(months_balance)
FROM bureau_balance
GROUP BY sk_id_bureau
UNION ALL
SELECT
    sk_id_bureau,
    'avg_buro_buro_bal_status_' || level,
    avg((status IS NOT DISTINCT FROM level)::INT)
FROM months
GROUP BY sk_id_bureau, level
