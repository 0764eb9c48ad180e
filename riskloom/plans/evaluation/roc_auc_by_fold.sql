-- The AUC of the outside scores per fold and overall, from rank sums.
WITH expected AS (
    SELECT score_name, unnest(range(6))::INT AS fold
    FROM (VALUES ('ext_source_1'), ('ext_source_2'), ('ext_source_3')) AS names(score_name)
),
scores AS (
    SELECT score_name, unnest([0, (sk_id_curr % 5 + 5) % 5 + 1])::INT AS fold, target, -safety
        AS score
    FROM application_train
    UNPIVOT (safety FOR score_name IN (ext_source_1, ext_source_2, ext_source_3))
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY score_name, fold ORDER BY score)
            + (count(*) OVER (PARTITION BY score_name, fold, score) - 1) / 2 AS mid_rank
    FROM scores
    WHERE NOT isnan(score)
)
SELECT
    score_name, fold,
    count(*) FILTER (target = 1) AS positives,
    count(*) FILTER (target = 0) AS negatives,
    (sum(mid_rank) FILTER (target = 1) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM expected LEFT JOIN ranked USING (score_name, fold)
GROUP BY score_name, fold
