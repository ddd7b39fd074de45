WITH twos AS (
    SELECT one.order_id, [one.product_id, other.product_id] AS products
    FROM basket_items AS one
    JOIN basket_items AS other ON other.order_id = one.order_id AND other.product_id > one.product_id
    QUALIFY count(*) OVER (PARTITION BY products) >= 5
),
threes AS (
    SELECT twos.order_id, list_append(twos.products, product_id) AS products
    FROM twos
    JOIN basket_items ON basket_items.order_id = twos.order_id AND product_id > twos.products[2]
    QUALIFY count(*) OVER (PARTITION BY twos.products, product_id) >= 5
),
fours AS (
    SELECT threes.order_id, list_append(threes.products, product_id) AS products
    FROM threes
    JOIN basket_items ON basket_items.order_id = threes.order_id AND product_id > threes.products[3]
)
SELECT products[1] AS product_1, products[2] AS product_2, products[3] AS product_3, products[4] AS product_4,
       len(products)::INT AS bundle_size, count(*) AS orders
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY products
HAVING orders >= 5
