-- Codes by first appearance in train.
WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
cells AS (
    SELECT split, sk_id_curr, column_name, category
    FROM applications UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        name_income_type,
        occupation_type,
        organization_type
    ))
),
codes AS (
    SELECT
        column_name,
        category,
        row_number() OVER (PARTITION BY column_name ORDER BY min(sk_id_curr)) - 1 AS code
    FROM cells
    WHERE split = 'train' AND category IS NOT NULL
    GROUP BY column_name, category
)
SELECT
    split,
    sk_id_curr,
    coalesce(max(code) FILTER (column_name = 'name_income_type'), -1)::INT AS name_income_type_code,
    coalesce(max(code) FILTER (column_name = 'occupation_type'), -1)::INT AS occupation_type_code,
    coalesce(max(code) FILTER (column_name = 'organization_type'), -1)::INT
        AS organization_type_code
FROM cells LEFT JOIN codes USING (column_name, category)
GROUP BY split, sk_id_curr
