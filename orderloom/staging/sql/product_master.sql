-- The margin is rounded in whole numbers, from prices in millionths.
WITH priced AS (
    SELECT *,
           (list_price::VARCHAR::DECIMAL(28, 6) * 1000000)::HUGEINT AS price,
           price - (cost_price::VARCHAR::DECIMAL(28, 6) * 1000000)::HUGEINT AS gain
    FROM kept_records
)
SELECT * EXCLUDE (is_offered, _loaded_at, data, doc, price, gain),
       sign(gain * price) * ((abs(gain) * 20000 + abs(price)) // nullif(2 * abs(price), 0)) / 100
           AS margin_pct,
       ifnull(qty_on_hand <= reorder_level, false) AS is_low_stock
FROM priced
