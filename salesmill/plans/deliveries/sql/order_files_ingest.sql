-- uses: delivered_lines
SELECT file_id, line_no, try_cast(order_id AS BIGINT) AS order_id,
       try_cast(customer_id AS BIGINT) AS customer_id, try_cast(product_id AS BIGINT) AS product_id,
       try_cast(order_date AS DATE) AS order_date,
       try_cast(net_amount AS DECIMAL(18, 2)) AS net_amount, status, shipping_state,
       try_cast(quantity AS INT) AS quantity, try_cast(discount_pct AS INT) AS discount_pct,
       payment_method, order_note
FROM delivered_lines
WHERE reason IS NULL
