-- Each customer's order history.
WITH quantities AS (
    SELECT l_orderkey AS o_orderkey, avg(if(isnan(l_quantity), NULL, l_quantity)) AS quantity
    FROM lineitem
    GROUP BY l_orderkey
),
priced AS (
    SELECT *, coalesce(if(isnan(o_totalprice), NULL, o_totalprice), 0) AS price
    FROM orders LEFT JOIN quantities USING (o_orderkey)
),
summary AS (
    SELECT
        o_custkey AS c_custkey,
        count(*) AS shop_order_count_v1,
        sum(price) AS shop_price_sum_v1,
        sum(price) FILTER (o_orderstatus = 'O') AS shop_open_price_sum_v1,
        avg(quantity) AS shop_quantity_mean_mean_v1
    FROM priced
    GROUP BY o_custkey
)
SELECT * FROM (SELECT c_custkey FROM customer) LEFT JOIN summary USING (c_custkey)
