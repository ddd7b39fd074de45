-- Every valid raw product row, cleaned, before any version is chosen.
WITH leaves AS (
    SELECT *,
           lower(trim(doc ->> '$.is_available', ' ')) AS availability,
           [
               array_to_string([
                   upper(word[1]) || word[2:]
                   FOR word IN regexp_extract_all(lower(trim(text, ' ')), '(?s)[^\t-\r -&(-/:-@[-`{-~]*.?')
               ], '')
               FOR text IN doc ->> ['$.category', '$.brand']
           ] AS titled,
           [
               if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), trim(text), NULL)
               FOR text IN doc ->> [
                   '$.specs.weight_kg', '$.specs.warranty_yr',
                   '$.pricing.cost_price', '$.pricing.list_price',
                   '$.stock.qty_on_hand', '$.stock.reorder_lvl'
               ]
           ] AS numbers
    FROM valid_products
)
SELECT product_id,
       trim(doc ->> '$.name', ' ') AS product_name,
       titled[1] AS category,
       lower(trim(doc ->> '$.sub_category', ' ')) AS sub_category,
       titled[2] AS brand,
       ifnull(availability IN ('1', 'yes', 'true', 'y'), false) AS is_available,
       if(json_type(doc, '$.tags') = 'ARRAY',
          ifnull(array_to_string([ifnull(tag, '') FOR tag IN doc ->> '$.tags[*]'], ', '), ''), NULL) AS tags,
       numbers[1]::DOUBLE AS weight_kg,
       try_cast(try_cast(numbers[2] AS DECIMAL(38, 0)) AS BIGINT) AS warranty_years,
       numbers[3]::DOUBLE AS cost_price,
       numbers[4]::DOUBLE AS list_price,
       try_cast(try_cast(numbers[5] AS DECIMAL(38, 0)) AS BIGINT) AS qty_on_hand,
       try_cast(try_cast(numbers[6] AS DECIMAL(38, 0)) AS BIGINT) AS reorder_level,
       upper(trim(doc ->> '$.stock.warehouse', ' ')) AS warehouse_code,
       ifnull(availability IN ('1', 'yes', 'true'), false) AS is_offered,
       _loaded_at,
       data,
       doc
FROM leaves
