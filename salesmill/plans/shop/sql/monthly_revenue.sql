-- uses: clean_orders
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       sum(net_amount)::DECIMAL(28, 2) AS total_revenue, count(*) AS total_orders,
       (sign(total_revenue) * ((abs(total_revenue) * 200 + total_orders)::HUGEINT
           // nullif(2 * total_orders, 0)) * 0.01)::DECIMAL(18, 2) AS avg_order_value
FROM clean_orders
GROUP BY 1, 2
ORDER BY 1, 2
