WITH rates AS (
    SELECT currency_code, rate_date, max((_loaded_at, rate))[2] AS rate
    FROM exchange_rates
    WHERE isfinite(rate) AND rate > 0
    GROUP BY ALL
),
rated AS (
    SELECT *,
           if(currency_code = 'USD', 1, (
               SELECT arg_max(rate, rate_date)
               FROM rates
               WHERE rates.currency_code = line.currency_code AND rate_date <= line.order_date
           )) AS rate
    FROM paid_lines AS line
)
SELECT date_trunc('month', order_date)::DATE AS order_month,
       count(DISTINCT order_id) AS paid_orders,
       count(*) AS paid_lines,
       count(*) - count(rate) AS unconverted_lines,
       ifnull(fsum(gross_amount::DOUBLE * rate), 0) AS gross_revenue_usd,
       ifnull(fsum(net_amount * rate), 0) AS net_revenue_usd
FROM rated
GROUP BY 1
