-- The job counts its candidates exactly, so its result can be stated.
SELECT column_name, key_id, count(*) AS approx_rows
FROM shop_orders UNPIVOT (key_id FOR column_name IN (customer_id, product_id))
GROUP BY 1, 2
HAVING count(*) * 100 >= (SELECT count(*) FROM shop_orders)
