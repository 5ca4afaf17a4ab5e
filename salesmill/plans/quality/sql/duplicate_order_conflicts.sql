-- uses: clean_orders
SELECT order_id, sum(copies)::BIGINT AS row_count, count(*) AS variant_count,
       concat_ws(',',
           if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
           if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
           if(count(DISTINCT [order_date]) > 1, 'order_date', NULL),
           if(count(DISTINCT [net_amount]) > 1, 'net_amount', NULL),
           if(count(DISTINCT [status]) > 1, 'status', NULL),
           if(count(DISTINCT [shipping_state]) > 1, 'shipping_state', NULL),
           if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
           if(count(DISTINCT [discount_pct]) > 1, 'discount_pct', NULL),
           if(count(DISTINCT [payment_method]) > 1, 'payment_method', NULL),
           if(count(DISTINCT [order_note]) > 1, 'order_note', NULL)
       ) AS differing_columns,
       order_id NOT IN (SELECT order_id FROM clean_orders) AND bool_or(
           customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
           AND net_amount IS NOT NULL AND coalesce(upper(status) <> 'CANCELLED', false)
       ) AS lost_valid_row
FROM (SELECT *, count(*) AS copies FROM shop_orders WHERE order_id IS NOT NULL GROUP BY ALL)
GROUP BY order_id
HAVING count(*) > 1
