SELECT customer_id,
       sum(if(category = 'Electronics', net, 0))::DOUBLE AS electronics_revenue,
       sum(if(category = 'Apparel', net, 0))::DOUBLE AS apparel_revenue,
       sum(if(category = 'Home Goods', net, 0))::DOUBLE AS home_goods_revenue
FROM measured_facts
GROUP BY ALL
