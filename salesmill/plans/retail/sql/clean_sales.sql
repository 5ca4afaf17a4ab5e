-- uses: surviving_sales
SELECT * REPLACE (
           upper(status) AS status,
           upper(trim(product_name, ' ')) AS product_name,
           upper(trim(region, ' ')) AS region
       ),
       current_timestamp AS processed_at
FROM surviving_sales s
WHERE sale_date IS NOT NULL AND s.product_name IS NOT NULL AND s.region IS NOT NULL
  AND net_amount IS NOT NULL AND s.status = 'Completed'
