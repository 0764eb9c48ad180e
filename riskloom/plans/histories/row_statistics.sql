-- Statistics across each credit's amounts.
WITH listed AS (
    SELECT
        sk_id_bureau,
        [
            amt_credit_max_overdue,
            amt_credit_sum,
            amt_credit_sum_debt,
            amt_credit_sum_limit,
            amt_annuity
        ] AS amounts,
        list_filter(amounts, lambda x: NOT isnan(x)) AS present
    FROM bureau
),
centred AS (
    SELECT *, list_transform(present, lambda x: x - list_avg(present)) AS deviations FROM listed
)
SELECT
    sk_id_bureau,
    len(present)::INT AS present_count,
    coalesce(list_sum(present), 0) AS row_sum,
    list_avg(present) AS row_mean,
    list_stddev_samp(present) AS row_std,
    CASE
        WHEN len(present) < 4 THEN NULL
        WHEN list_min(present) = list_max(present) THEN 0
        ELSE list_kurtosis(deviations)
    END AS row_kurtosis,
    CASE WHEN len(present) = 5 THEN list_product(list_transform(present, lambda x: x + 0.1)) END
        AS row_product
FROM centred
