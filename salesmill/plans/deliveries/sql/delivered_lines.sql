-- uses: delivered_fields
-- Every data line with its order columns as text, and the reason to reject it, if any.
WITH named AS (
    SELECT *,
           fields[list_position(header, 'order_id')] AS order_id,
           fields[list_position(header, 'customer_id')] AS customer_id,
           fields[list_position(header, 'product_id')] AS product_id,
           fields[list_position(header, 'order_date')] AS order_date,
           nullif(fields[list_position(header, 'net_amount')], 'NaN') AS net_amount,
           fields[list_position(header, 'status')] AS status,
           fields[list_position(header, 'shipping_state')] AS shipping_state,
           fields[list_position(header, 'quantity')] AS quantity,
           fields[list_position(header, 'discount_pct')] AS discount_pct,
           fields[list_position(header, 'payment_method')] AS payment_method,
           fields[list_position(header, 'order_note')] AS order_note
    FROM delivered_fields
)
SELECT *,
       CASE
           WHEN fields IS NULL OR len(fields) <> len(header) THEN NULL
           WHEN order_id IS NOT NULL
            AND (order_id NOT SIMILAR TO '-?[0-9]+' OR try_cast(order_id AS BIGINT) IS NULL)
               THEN 'order_id'
           WHEN customer_id IS NOT NULL
            AND (customer_id NOT SIMILAR TO '-?[0-9]+' OR try_cast(customer_id AS BIGINT) IS NULL)
               THEN 'customer_id'
           WHEN product_id IS NOT NULL
            AND (product_id NOT SIMILAR TO '-?[0-9]+' OR try_cast(product_id AS BIGINT) IS NULL)
               THEN 'product_id'
           WHEN order_date IS NOT NULL
            AND (order_date NOT SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' OR order_date LIKE '0000%'
                 OR try_cast(order_date AS DATE) IS NULL) THEN 'order_date'
           WHEN net_amount IS NOT NULL
            AND (net_amount NOT SIMILAR TO '-?[0-9]+(\.[0-9]{1,2})?'
                 OR try_cast(net_amount AS DECIMAL(18, 2)) IS NULL) THEN 'net_amount'
           WHEN quantity IS NOT NULL
            AND (quantity NOT SIMILAR TO '-?[0-9]+' OR try_cast(quantity AS INT) IS NULL)
               THEN 'quantity'
           WHEN discount_pct IS NOT NULL
            AND (discount_pct NOT SIMILAR TO '-?[0-9]+' OR try_cast(discount_pct AS INT) IS NULL)
               THEN 'discount_pct'
       END AS bad_column,
       CASE
           WHEN fields IS NULL THEN 'quoting'
           WHEN len(fields) <> len(header) THEN 'field_count'
           WHEN bad_column IS NOT NULL THEN 'value'
       END AS reason
FROM named
