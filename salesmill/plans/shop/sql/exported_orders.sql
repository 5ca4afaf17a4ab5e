-- The table as it reads back from CSV, where empty text is null.
SELECT * REPLACE (
    nullif(status, '') AS status,
    nullif(shipping_state, '') AS shipping_state,
    nullif(payment_method, '') AS payment_method,
    nullif(order_note, '') AS order_note
)
FROM shop_orders
