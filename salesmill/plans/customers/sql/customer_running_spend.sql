-- uses: clean_orders
SELECT order_id, customer_id, order_date, net_amount, row_number() OVER history AS order_number,
       (sum(net_amount) OVER history)::DECIMAL(28, 2) AS running_spend,
       (order_date - lag(order_date) OVER history)::INT AS days_since_previous
FROM clean_orders
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
