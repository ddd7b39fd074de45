WITH prices AS (SELECT product_id, cost_price, list_price, margin_pct FROM product_master)
SELECT 'product_id_not_null' AS rule, * FROM prices WHERE product_id IS NULL
UNION ALL
SELECT 'list_price_covers_cost', * FROM prices WHERE list_price < cost_price
UNION ALL
SELECT 'margin_pct_range', * FROM prices WHERE margin_pct NOT BETWEEN 0 AND 100
