-- uses: surviving_orders, clean_products
SELECT category, year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       count(*) AS total_orders,
       count(*) FILTER (outcome = 'CANCELLED') AS cancelled_orders,
       count(*) FILTER (outcome = 'RETURNED') AS returned_orders,
       coalesce(sum(net_amount) FILTER (outcome = 'CANCELLED'), 0)::DECIMAL(28, 2)
           AS cancelled_amount,
       coalesce(sum(net_amount) FILTER (outcome = 'RETURNED'), 0)::DECIMAL(28, 2)
           AS returned_amount,
       cancelled_orders / total_orders AS cancel_rate,
       returned_orders / total_orders AS return_rate
FROM (SELECT *, upper(trim(status, ' ')) AS outcome FROM surviving_orders) o
LEFT JOIN clean_products USING (product_id)
WHERE customer_id IS NOT NULL AND o.product_id IS NOT NULL AND order_date IS NOT NULL
  AND net_amount IS NOT NULL
GROUP BY 1, 2, 3
