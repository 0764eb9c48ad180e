-- Statistics of each contract status's 0/1 column per card holder.
WITH levels AS (
    SELECT list(name_contract_status)
    FROM (SELECT name_contract_status FROM credit_card_balance UNION SELECT NULL)
),
flags AS (
    SELECT sk_id_curr, status, (name_contract_status IS NOT DISTINCT FROM status)::INT AS flag
    FROM (SELECT *, unnest((FROM levels)) AS status FROM credit_card_balance)
    WHERE sk_id_curr IS NOT NULL
)
SELECT
    sk_id_curr,
    status,
    min(flag) AS status_min,
    max(flag) AS status_max,
    avg(flag) AS status_mean,
    sum(flag)::BIGINT AS status_sum,
    var_samp(flag) AS status_var
FROM flags
GROUP BY sk_id_curr, status
