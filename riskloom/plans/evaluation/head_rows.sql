-- The applications of a trial run.
WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
kept AS (FROM applications WHERE code_gender IS DISTINCT FROM 'XNA')
SELECT
    split,
    sk_id_curr,
    (row_number() OVER (PARTITION BY split ORDER BY sk_id_curr) - 1)::INT AS position,
    target
FROM kept
QUALIFY position <= if(split = 'train', 5000, 1000)
