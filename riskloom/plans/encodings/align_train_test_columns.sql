-- The encoded columns of train and test, and those that are kept.
WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
described AS (
    SELECT 'train' AS split, column_name, column_type FROM (DESCRIBE application_train)
    UNION ALL
    SELECT 'test', column_name, column_type FROM (DESCRIBE application_test)
),
encoded(split, column_name, kind, category) AS (
    SELECT split, column_name, if(column_type = 'VARCHAR', 'missing', 'numeric'), NULL
    FROM described
    UNION
    SELECT split, column_name, 'value', category
    FROM applications UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        name_contract_type,
        code_gender,
        flag_own_car,
        flag_own_realty,
        name_income_type,
        name_education_type,
        name_family_status,
        occupation_type,
        organization_type
    ))
    WHERE category IS NOT NULL
)
SELECT
    column_name,
    kind,
    category,
    bool_or(split = 'train') AS in_train,
    bool_or(split = 'test') AS in_test,
    count(*) = 2 OR column_name = 'target' AS kept
FROM encoded
GROUP BY column_name, kind, category
