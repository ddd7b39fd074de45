-- The raw product rows that are one JSON object, under the id that the payload gives.
SELECT data, _loaded_at, doc, trim(doc ->> '$.product_id', ' ') AS product_id
FROM (
    SELECT data, _loaded_at, CASE WHEN json_valid(data) THEN data::JSON::VARIANT::JSON END AS doc
    FROM raw_products
)
WHERE json_type(doc) = 'OBJECT'
