-- uses: sales_master
SELECT grouping(order_year, shipping_state, category, customer_segment)::INT AS rolled_up,
       order_year, shipping_state, category, customer_segment,
       count(DISTINCT customer_id) AS total_customers, count(*) AS total_orders,
       sum(net_amount)::DECIMAL(28, 2) AS total_revenue
FROM (SELECT *, year(order_date)::INT AS order_year FROM sales_master)
GROUP BY CUBE (order_year, shipping_state, category, customer_segment)
HAVING count(*) > 0
