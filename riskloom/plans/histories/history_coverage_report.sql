-- How each history table links to its parents.
WITH names(table_name) AS (
    VALUES
        ('bureau'),
        ('bureau_balance'),
        ('previous_application'),
        ('pos_cash_balance'),
        ('installments_payments'),
        ('credit_card_balance')
),
children(table_name, id) AS (
    SELECT 'bureau', sk_id_curr FROM bureau
    UNION ALL
    SELECT 'bureau_balance', sk_id_bureau FROM bureau_balance
    UNION ALL
    SELECT 'previous_application', sk_id_curr FROM previous_application
    UNION ALL
    SELECT 'pos_cash_balance', sk_id_curr FROM pos_cash_balance
    UNION ALL
    SELECT 'installments_payments', sk_id_curr FROM installments_payments
    UNION ALL
    SELECT 'credit_card_balance', sk_id_curr FROM credit_card_balance
),
applicants AS (
    SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_test
),
parents AS (
    SELECT table_name, sk_id_curr AS id, true AS is_parent
    FROM applicants JOIN names ON table_name <> 'bureau_balance'
    UNION ALL
    SELECT 'bureau_balance', sk_id_bureau, true FROM bureau
),
links AS (
    FROM (SELECT table_name, id, count(*) AS n FROM children GROUP BY table_name, id)
    FULL JOIN parents USING (table_name, id)
)
SELECT
    table_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_key_rows,
    coalesce(sum(n) FILTER (id IS NOT NULL AND is_parent IS NULL), 0)::BIGINT AS orphan_rows,
    count(id) FILTER (n > 0) AS key_count,
    count(is_parent) FILTER (n IS NULL) AS parents_without_rows,
    coalesce(max(n) FILTER (id IS NOT NULL), 0) AS largest_key_rows
FROM names LEFT JOIN links USING (table_name)
GROUP BY table_name
