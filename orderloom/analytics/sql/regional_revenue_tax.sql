SELECT level,
       currency_code,
       if(level = 'currency', NULL, region) AS region,
       if(level = 'country', country_code, NULL) AS country_code,
       count(DISTINCT order_id) AS orders,
       ifnull(sum(net), 0)::DOUBLE AS net_revenue,
       ifnull(sum(net_amount * tax_rate_pct / 100), 0) AS tax_amount,
       count(*) FILTER (tax_rate_pct IS NULL) AS unrated_lines
FROM (SELECT *, unnest(['country', 'region', 'currency']) AS level FROM paid_lines)
LEFT JOIN country_config USING (country_code)
GROUP BY 1, 2, 3, 4
