SELECT *
FROM shop_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY customer_id, product_id, order_date, net_amount, status, shipping_state, quantity,
             discount_pct, payment_method, order_note
) = 1
