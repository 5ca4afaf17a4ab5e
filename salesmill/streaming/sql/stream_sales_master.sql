-- uses: sales_master
SELECT order_id, customer_id, product_id, order_date, net_amount, status, shipping_state,
       customer_segment, city, product_name, category, brand
FROM sales_master
