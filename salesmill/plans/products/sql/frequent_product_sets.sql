-- uses: clean_orders
WITH RECURSIVE holdings AS (
    SELECT DISTINCT customer_id, product_id FROM clean_orders
), population AS (
    SELECT count(DISTINCT customer_id) FROM holdings
), held_sets (customer_id, products, customers) AS (
    SELECT customer_id, [product_id], count(*) OVER (PARTITION BY product_id) FROM holdings
    UNION ALL
    SELECT customer_id, list_append(products, product_id),
           count(*) OVER (PARTITION BY products, product_id) AS holders
    FROM held_sets JOIN holdings USING (customer_id)
    WHERE product_id > products[-1]
    QUALIFY holders >= 10 AND holders * 1000 >= (FROM population)
)
SELECT DISTINCT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
       customers AS total_customers, customers / (FROM population) AS support
FROM held_sets
WHERE len(products) > 1
