-- Codes and statistics shared by train and test.
WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
kept AS (FROM applications WHERE code_gender IS DISTINCT FROM 'XNA'),
placed AS (
    SELECT
        *,
        row_number() OVER (ORDER BY split = 'test', sk_id_curr) AS place,
        list_filter([ext_source_1, ext_source_2, ext_source_3], lambda x: NOT isnan(x)) AS scores
    FROM kept
),
firsts AS (
    SELECT
        *,
        min(place) FILTER (code_gender IS NOT NULL) OVER (PARTITION BY code_gender)
            AS first_code_gender,
        min(place) FILTER (flag_own_car IS NOT NULL) OVER (PARTITION BY flag_own_car)
            AS first_flag_own_car,
        min(place) FILTER (flag_own_realty IS NOT NULL) OVER (PARTITION BY flag_own_realty)
            AS first_flag_own_realty,
        nullif(days_employed, 365243)::DOUBLE / days_birth AS employed_share,
        list_stddev_samp(scores) AS spread
    FROM placed
)
SELECT
    split,
    sk_id_curr,
    target,
    if(code_gender IS NULL, -1, dense_rank() OVER (ORDER BY first_code_gender) - 1) AS code_gender,
    if(flag_own_car IS NULL, -1, dense_rank() OVER (ORDER BY first_flag_own_car) - 1)
        AS flag_own_car,
    if(flag_own_realty IS NULL, -1, dense_rank() OVER (ORDER BY first_flag_own_realty) - 1)
        AS flag_own_realty,
    median(if(isnan(amt_income_total), NULL, amt_income_total))
        FILTER (organization_type IS NOT NULL)
        OVER (PARTITION BY organization_type) AS new_inc_by_org,
    if(isnan(employed_share), NULL, employed_share) AS new_employ_to_birth_ratio,
    if(len(scores) = 3, list_product(scores), NULL) AS new_sources_prod,
    list_avg(scores) AS new_ext_sources_mean,
    coalesce(spread, avg(spread) OVER ()) AS new_scores_std
FROM firsts
