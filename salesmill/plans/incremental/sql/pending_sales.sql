-- uses: sales_mark
-- The slice after the mark; is_new is false for versions that the target holds already.
SELECT s.*,
       NOT EXISTS (
           FROM reporting_sales r WHERE r.sale_id = s.sale_id AND r.updated_at = s.updated_at
       ) AS is_new
FROM source_sales s
WHERE updated_at > coalesce((FROM sales_mark), '-infinity')
