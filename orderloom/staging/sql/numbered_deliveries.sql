-- Every valid delivery with a number of its own, which is greater for an event's newer versions.
SELECT *,
       row_number() OVER (ORDER BY _loaded_at, data) AS delivery,
       row_number() OVER (PARTITION BY event_id ORDER BY _loaded_at DESC, data DESC) = 1 AS is_kept
FROM cleaned_deliveries
