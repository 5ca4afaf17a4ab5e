-- uses: clean_orders, order_files_ingest
WITH latest AS (
    SELECT i.* EXCLUDE (file_id, line_no) REPLACE (upper(status) AS status), i.file_id
    FROM order_files_ingest i JOIN order_files f ON f.file_id = i.file_id
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY arrived_at DESC, i.file_id DESC, line_no DESC
    ) = 1
)
SELECT * EXCLUDE (orders_processed_at), NULL::BIGINT AS file_id
FROM clean_orders ANTI JOIN latest USING (order_id)
UNION ALL
SELECT *
FROM latest
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
  AND net_amount IS NOT NULL AND status <> 'CANCELLED'
