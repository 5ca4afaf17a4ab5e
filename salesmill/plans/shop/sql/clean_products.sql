-- uses: surviving_products
SELECT product_id, product_name,
       trim(array_to_string(list_transform(
           string_split(COLUMNS('^(category|brand)$'), ' '),
           lambda word: upper(word[:1]) || lower(word[2:])
       ), ' '), ' '),
       upper(trim(status, ' ')) AS product_status,
       list_price, current_timestamp AS products_processed_at
FROM surviving_products
WHERE product_name IS NOT NULL AND category IS NOT NULL AND upper(trim(status, ' ')) <> 'INACTIVE'
