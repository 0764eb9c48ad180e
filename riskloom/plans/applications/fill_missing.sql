-- Gaps filled with train means or a constant.
WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
),
clean AS (
    SELECT
        split,
        sk_id_curr,
        if(isnan(ext_source_1), NULL, ext_source_1) AS ext_source_1,
        if(isnan(ext_source_2), NULL, ext_source_2) AS ext_source_2,
        if(isnan(ext_source_3), NULL, ext_source_3) AS ext_source_3,
        if(isnan(amt_annuity), NULL, amt_annuity) AS amt_annuity,
        if(isnan(amt_goods_price), NULL, amt_goods_price) AS amt_goods_price,
        if(isnan(own_car_age), NULL, own_car_age) AS own_car_age,
        nullif(days_employed, 365243) AS days_employed
    FROM applications
)
SELECT
    split,
    sk_id_curr,
    coalesce(ext_source_1, avg(ext_source_1) FILTER (split = 'train') OVER ()) AS ext_source_1,
    coalesce(ext_source_2, avg(ext_source_2) FILTER (split = 'train') OVER ()) AS ext_source_2,
    coalesce(ext_source_3, avg(ext_source_3) FILTER (split = 'train') OVER ()) AS ext_source_3,
    coalesce(amt_annuity, avg(amt_annuity) FILTER (split = 'train') OVER ()) AS amt_annuity,
    coalesce(amt_goods_price, avg(amt_goods_price) FILTER (split = 'train') OVER ())
        AS amt_goods_price,
    coalesce(days_employed, avg(days_employed) FILTER (split = 'train') OVER ()) AS days_employed,
    coalesce(own_car_age, -999) AS own_car_age,
    7 - list_count([*COLUMNS(* EXCLUDE (split, sk_id_curr))]) AS missing_count
FROM clean
