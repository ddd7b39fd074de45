WITH stocked AS (
    SELECT *, ifnull(cost_price > 0 AND list_price > 0, false) AS is_priced
    FROM product_master
    WHERE product_id IS NOT NULL AND qty_on_hand > 0
)
SELECT warehouse_code,
       category,
       count(*) AS products,
       count(*) FILTER (NOT is_priced) AS unpriced_products,
       sum(qty_on_hand)::BIGINT AS units,
       sum(if(is_priced, qty_on_hand * cost_price::DECIMAL(18, 6), 0))::DOUBLE AS cost_value,
       sum(if(is_priced, qty_on_hand * list_price::DECIMAL(18, 6), 0))::DOUBLE AS list_value
FROM stocked
GROUP BY ALL
