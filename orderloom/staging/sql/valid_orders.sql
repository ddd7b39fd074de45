-- The raw order rows that are one JSON object. Going through VARIANT keeps the last repeated name.
SELECT *, trim(doc ->> '$.event_id', ' ') AS event_id
FROM (
    SELECT *, CASE WHEN json_valid(data) THEN data::JSON::VARIANT::JSON END AS doc
    FROM raw_orders
)
WHERE json_type(doc) = 'OBJECT'
