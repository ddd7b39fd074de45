-- Each item of every real delivery with both its delivered JSON and its cleaned values.
WITH items AS (
    SELECT *, unnest(doc -> '$.order.items[*]') AS item FROM numbered_deliveries WHERE NOT is_test
),
numeric_texts AS (
    SELECT *,
           [
               if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), trim(text), NULL)
               FOR text IN [
                   item ->> '$.qty', translate(item ->> '$.unit_price', '$,', ''), item ->> '$.discount_pct'
               ]
           ] AS numbers
    FROM items
)
SELECT *,
       trim(item ->> '$.product_id', ' ') AS product_id,
       nullif(try_cast(try_cast(numbers[1] AS DECIMAL(38, 0)) AS BIGINT), 0) AS quantity,
       try_cast(numbers[2] AS DECIMAL(12, 2)) AS unit_price,
       if(try_cast(numbers[3] AS DOUBLE) <= 60, try_cast(numbers[3] AS DOUBLE), NULL) AS discount_pct
FROM numeric_texts
