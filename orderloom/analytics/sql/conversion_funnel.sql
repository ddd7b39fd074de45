WITH pauses AS (
    SELECT *,
           occurred_at > lag(occurred_at) OVER (PARTITION BY customer_id ORDER BY occurred_at)
               + INTERVAL 30 MINUTE AS after_pause
    FROM current_events
    WHERE customer_id IS NOT NULL AND occurred_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY occurred_at) AS session
    FROM pauses
),
sessions AS (
    SELECT min(occurred_at)::DATE AS session_date,
           first(channel ORDER BY occurred_at, event_id NULLS LAST) AS channel,
           list({'kind': event_type, 'time': occurred_at}) AS steps,
           bool_or(event_type = 'order_placed') AS has_order
    FROM numbered
    GROUP BY customer_id, session
),
views AS (SELECT *, list_min([s.time FOR s IN steps IF s.kind = 'page_view']) AS viewed_at FROM sessions),
carts AS (
    SELECT *, list_min([s.time FOR s IN steps IF s.kind = 'add_to_cart' AND s.time >= viewed_at]) AS carted_at
    FROM views
),
checkouts AS (
    SELECT *, list_min([s.time FOR s IN steps IF s.kind = 'checkout' AND s.time >= carted_at]) AS checkout_at
    FROM carts
)
SELECT session_date,
       channel,
       count(*) AS sessions,
       count(viewed_at) AS viewed,
       count(carted_at) AS carted,
       count(checkout_at) AS checked_out,
       count(list_min([s.time FOR s IN steps IF s.kind = 'order_placed' AND s.time >= checkout_at])) AS ordered,
       count(*) FILTER (has_order) AS with_order
FROM checkouts
GROUP BY session_date, channel
