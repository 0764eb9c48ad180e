-- The positions of each application's ones in train's vocabulary.
WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
sources(place, column_name) AS (
    VALUES
        (1, 'name_contract_type'),
        (2, 'code_gender'),
        (3, 'flag_own_car'),
        (4, 'flag_own_realty'),
        (5, 'name_income_type'),
        (6, 'name_education_type'),
        (7, 'name_family_status'),
        (8, 'occupation_type'),
        (9, 'organization_type')
),
cells AS (
    SELECT split, sk_id_curr, column_name, category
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
),
levels AS (
    SELECT column_name, category FROM cells WHERE split = 'train'
    UNION
    SELECT column_name, NULL FROM sources
),
vocabulary AS (
    SELECT *, (row_number() OVER (ORDER BY place, category NULLS LAST) - 1)::INT AS position
    FROM levels JOIN sources USING (column_name)
)
SELECT
    split,
    sk_id_curr,
    (SELECT count(*)::INT FROM vocabulary) AS width,
    coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS ones
FROM cells
LEFT JOIN vocabulary
    ON cells.column_name = vocabulary.column_name
    AND cells.category IS NOT DISTINCT FROM vocabulary.category
GROUP BY split, sk_id_curr
