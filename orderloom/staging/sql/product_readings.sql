-- One record per product with an id and load time.
SELECT *
FROM cleaned_records
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, _loaded_at ORDER BY data DESC) = 1
