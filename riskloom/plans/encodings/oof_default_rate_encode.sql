-- Default rates per category from the other folds.
WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
cells AS (
    SELECT
        split,
        sk_id_curr,
        target,
        if(split = 'train', (sk_id_curr % 5 + 5) % 5 + 1, 0)::INT AS own_fold,
        column_name,
        category
    FROM applications UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        name_income_type,
        occupation_type,
        organization_type
    ))
),
peers AS (
    SELECT
        folds.fold AS own_fold,
        column_name,
        category,
        avg(target) AS peer_mean,
        sum(target)::DOUBLE AS peer_sum,
        count(*) AS peer_count,
        coalesce(stddev_samp(target), -999) AS peer_std
    FROM cells JOIN range(6) AS folds(fold) ON cells.own_fold <> folds.fold
    WHERE split = 'train'
    GROUP BY folds.fold, column_name, category
)
SELECT
    split,
    sk_id_curr,
    nullif(own_fold, 0)::INT AS fold,
    max(peer_mean) FILTER (column_name = 'name_income_type') AS name_income_type_target_mean,
    max(peer_sum) FILTER (column_name = 'name_income_type') AS name_income_type_target_sum,
    max(peer_count) FILTER (column_name = 'name_income_type') AS name_income_type_target_count,
    max(peer_std) FILTER (column_name = 'name_income_type') AS name_income_type_target_std,
    max(peer_mean) FILTER (column_name = 'occupation_type') AS occupation_type_target_mean,
    max(peer_sum) FILTER (column_name = 'occupation_type') AS occupation_type_target_sum,
    max(peer_count) FILTER (column_name = 'occupation_type') AS occupation_type_target_count,
    max(peer_std) FILTER (column_name = 'occupation_type') AS occupation_type_target_std,
    max(peer_mean) FILTER (column_name = 'organization_type') AS organization_type_target_mean,
    max(peer_sum) FILTER (column_name = 'organization_type') AS organization_type_target_sum,
    max(peer_count) FILTER (column_name = 'organization_type') AS organization_type_target_count,
    max(peer_std) FILTER (column_name = 'organization_type') AS organization_type_target_std
FROM cells LEFT JOIN peers USING (own_fold, column_name, category)
GROUP BY split, sk_id_curr, own_fold
