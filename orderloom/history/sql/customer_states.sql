-- What each load said about a customer.
SELECT customer_id, trim(stated_tier, ' ') AS customer_tier, trim(city, ' ') AS city, _loaded_at
FROM cleaned_deliveries
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, _loaded_at ORDER BY data DESC) = 1
