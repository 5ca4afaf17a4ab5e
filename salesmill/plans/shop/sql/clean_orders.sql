-- uses: surviving_orders
SELECT * REPLACE (upper(status) AS status), current_timestamp AS orders_processed_at
FROM surviving_orders
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
  AND net_amount IS NOT NULL AND upper(status) <> 'CANCELLED'
