-- Every valid raw order row with its event's cleaned columns, before any version is chosen.
WITH leaves AS (
    SELECT *,
           doc ->> '$.occurred_at' AS occurred,
           doc ->> '$.order.placed_at' AS placed,
           trim(translate(doc ->> '$.order.total_amount', '$,', ''), ' ') AS stated_total,
           [
               array_to_string([
                   upper(word[1]) || word[2:]
                   FOR word IN regexp_extract_all(lower(text), '(?s)[^\t-\r -&(-/:-@[-`{-~]*.?')
               ], '')
               FOR text IN [
                   trim(doc ->> '$.customer.name', ' '),
                   doc ->> '$.customer.tier',
                   doc ->> '$.customer.address.city'
               ]
           ] AS titled
    FROM valid_orders
)
SELECT _loaded_at,
       event_id,
       lower(trim(doc ->> '$.event_type', ' ')) AS event_type,
       if(regexp_full_match(occurred, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?'),
          try_strptime(occurred, '%d/%m/%Y %H:%M:%S'), NULL) AS occurred_at,
       trim(doc ->> '$.customer.id', ' ') AS customer_id,
       titled[1] AS customer_name,
       lower(trim(doc ->> '$.customer.email', ' ')) AS email,
       right(regexp_replace(doc ->> '$.customer.phone', '\D', '', 'g'), 10) AS phone,
       coalesce(titled[2], 'Standard') AS customer_tier,
       titled[3] AS city,
       upper(trim(doc ->> '$.customer.address.country', ' ')) AS country_code,
       trim(doc ->> '$.order.order_id', ' ') AS order_id,
       translate(lower(trim(doc ->> '$.order.channel', ' ')), ' ', '_') AS channel,
       CASE WHEN regexp_full_match(placed, '\d\d/\d\d/\d{4}') THEN try_strptime(placed, '%d/%m/%Y')
            WHEN regexp_full_match(placed, '\d{4}-\d\d?-\d\d?') THEN try_strptime(placed, '%Y-%m-%d')
       END::DATE AS order_date,
       upper(trim(doc ->> '$.order.currency', ' ')) AS currency_code,
       if(regexp_full_match(stated_total, '[0-9.eE+-]+'), try_cast(stated_total AS DECIMAL(12, 2)), NULL)
           AS order_total,
       translate(lower(doc ->> '$.order.payment.method'), ' ', '_') AS payment_method,
       lower(doc ->> '$.order.payment.status') AS payment_status,
       coalesce(json_array_length(doc, '$.order.items'), 0)::INT AS item_count,
       lower(trim(doc ->> '$.metadata.is_test_event', ' ')) = 'true' AS is_test,
       titled[2] AS stated_tier,
       _source,
       data,
       doc
FROM leaves
