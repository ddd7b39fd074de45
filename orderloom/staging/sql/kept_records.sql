-- The newest record of each product.
SELECT *
FROM cleaned_records
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _loaded_at DESC, data DESC) = 1
