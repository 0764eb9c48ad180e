-- The share of each borrower's rows in every category.
WITH cells(sk_id_curr, table_name, column_name, category) AS (
    SELECT sk_id_curr, 'bureau', 'credit_active', credit_active
    FROM bureau
    UNION ALL
    SELECT sk_id_curr, 'bureau', 'credit_type', credit_type
    FROM bureau
    UNION ALL
    SELECT sk_id_curr, 'previous_application', 'name_contract_type', name_contract_type
    FROM previous_application
    UNION ALL
    SELECT sk_id_curr, 'previous_application', 'name_contract_status', name_contract_status
    FROM previous_application
    UNION ALL
    SELECT sk_id_curr, 'previous_application', 'name_loan_purpose', name_loan_purpose
    FROM previous_application
    UNION ALL
    SELECT sk_id_curr, 'pos_cash_balance', 'name_contract_status', name_contract_status
    FROM pos_cash_balance
)
SELECT
    *,
    count(*) / sum(count(*)) OVER (PARTITION BY sk_id_curr, table_name, column_name) AS share
FROM cells
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr, table_name, column_name, category
