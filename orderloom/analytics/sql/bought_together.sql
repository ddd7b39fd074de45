WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM basket_items),
pairs AS (
    SELECT one.product_id, other.product_id AS other_product_id,
           one.orders, other.orders AS other_orders, count(*) AS shared_orders
    FROM items AS one
    JOIN items AS other ON other.order_id = one.order_id AND other.product_id <> one.product_id
    GROUP BY ALL
    HAVING shared_orders >= 3
)
SELECT product_id,
       other_product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, other_product_id))::INT
           AS pair_rank,
       shared_orders,
       shared_orders / orders AS confidence,
       shared_orders / orders * (SELECT count(DISTINCT order_id) FROM basket_items) / other_orders AS lift
FROM pairs
QUALIFY pair_rank <= 10
