-- uses: clean_orders
SELECT d.product_id, d.order_date,
       count(*) FILTER (o.order_date = d.order_date) AS day_orders,
       (sum(net_amount) FILTER (o.order_date = d.order_date))::DECIMAL(28, 2) AS day_revenue,
       (sum(net_amount) FILTER (d.order_date - o.order_date < 7))::DECIMAL(28, 2) AS revenue_7_days,
       sum(net_amount)::DECIMAL(28, 2) AS revenue_28_days,
       count(*) AS orders_28_days
FROM (SELECT DISTINCT product_id, order_date FROM clean_orders) d
JOIN clean_orders o ON o.product_id = d.product_id AND d.order_date - o.order_date BETWEEN 0 AND 27
GROUP BY 1, 2
