-- uses: clean_orders
SELECT nullif(shipping_state, '') AS shipping_state, count(*) AS total_orders,
       sum(net_amount)::DECIMAL(28, 2) AS total_revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM clean_orders
GROUP BY 1
