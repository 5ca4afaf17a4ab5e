-- uses: sales_master
SELECT (row_number() OVER (ORDER BY order_date DESC, order_id DESC))::INT AS position,
       order_id, order_date, customer_id, customer_segment, product_name, category, net_amount,
       status, shipping_state
FROM sales_master
QUALIFY position <= 100
