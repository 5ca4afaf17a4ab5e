-- uses: clean_orders
WITH purchases AS (
    SELECT DISTINCT customer_id, order_date, product_id FROM clean_orders
), reach AS (
    SELECT product_id, count(DISTINCT customer_id) AS customers FROM purchases GROUP BY 1
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b,
           count(DISTINCT customer_id) AS pair_customers
    FROM purchases a JOIN purchases b USING (customer_id, order_date)
    WHERE a.product_id < b.product_id
    GROUP BY 1, 2
    HAVING pair_customers >= 3
)
SELECT pairs.*, a.customers AS customers_a, b.customers AS customers_b,
       pair_customers / (a.customers + b.customers - pair_customers) AS overlap
FROM pairs JOIN reach a ON a.product_id = product_a JOIN reach b ON b.product_id = product_b
