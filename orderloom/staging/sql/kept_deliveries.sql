-- The newest delivery of each event, which may be a test.
SELECT *
FROM cleaned_deliveries
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _loaded_at DESC, data DESC) = 1
