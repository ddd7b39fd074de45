WITH unmapped AS (
    SELECT 'channel_mapping' AS lookup, channel AS code, *
    FROM placed_lines
    ANTI JOIN channel_mapping ON channel_code = channel
    UNION ALL
    SELECT 'country_config', country_code, *
    FROM placed_lines
    ANTI JOIN country_config USING (country_code)
)
SELECT lookup,
       code,
       count(*) AS line_count,
       min(_loaded_at) AS first_loaded_at,
       ifnull(sum(net) FILTER (is_paid), 0)::DOUBLE AS paid_revenue
FROM unmapped
WHERE code IS NOT NULL
GROUP BY ALL
