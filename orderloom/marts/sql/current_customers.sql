WITH totals AS (
    SELECT customer_id,
           first(customer_name ORDER BY _loaded_at DESC, customer_name DESC) FILTER (customer_name <> '')
               AS customer_name,
           first(email ORDER BY _loaded_at DESC, email DESC) FILTER (email <> '') AS email,
           first(phone ORDER BY _loaded_at DESC, phone DESC) FILTER (phone <> '') AS phone,
           first(customer_tier ORDER BY _loaded_at DESC, customer_tier DESC) FILTER (customer_tier <> '')
               AS customer_tier,
           first(city ORDER BY _loaded_at DESC, city DESC) FILTER (city <> '') AS city,
           first(country_code ORDER BY _loaded_at DESC, country_code DESC) FILTER (country_code <> '')
               AS country_code,
           count(DISTINCT (customer_name, email, phone, customer_tier, city, country_code)) AS profiles,
           count(DISTINCT order_id) FILTER (is_paid) AS total_orders,
           (sum(net) FILTER (is_paid))::DOUBLE AS total_net_revenue,
           count(DISTINCT order_id) AS placed
    FROM placed_lines
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT * EXCLUDE (placed),
       CASE WHEN placed >= 10 THEN 'Platinum'
            WHEN placed >= 5 THEN 'Gold'
            WHEN placed >= 2 THEN 'Silver'
            ELSE 'Bronze'
       END AS customer_segment
FROM totals
