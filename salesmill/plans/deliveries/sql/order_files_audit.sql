-- uses: delivered_lines
WITH files AS (
    SELECT file_id, string_split(regexp_split_to_array(csv_text, '\r?\n')[1], ',') AS header,
           ['order_id', 'customer_id', 'product_id', 'order_date', 'net_amount', 'status',
            'shipping_state', 'quantity', 'discount_pct', 'payment_method', 'order_note'] AS known,
           first(file_id) OVER (PARTITION BY csv_text ORDER BY arrived_at, file_id) AS original
    FROM order_files
), tallies AS (
    SELECT file_id, count(*) - count(reason) AS accepted, count(reason) AS rejected,
           sum(try_cast(net_amount AS DECIMAL(18, 2))) FILTER (reason IS NULL) AS amount
    FROM delivered_lines
    GROUP BY 1
)
SELECT file_id, coalesce(accepted, 0) AS accepted_lines, coalesce(rejected, 0) AS rejected_lines,
       coalesce(amount, 0)::DECIMAL(28, 2) AS total_amount,
       nullif(array_to_string(list_filter(known, lambda name: name NOT IN header), ','), '')
           AS missing_columns,
       nullif(array_to_string(
           list_filter(header, lambda name: name <> '' AND name NOT IN known), ','
       ), '') AS unknown_columns,
       nullif(original, file_id) AS copy_of
FROM files LEFT JOIN tallies USING (file_id)
