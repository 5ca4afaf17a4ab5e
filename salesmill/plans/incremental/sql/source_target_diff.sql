-- uses: incremental_upsert
SELECT coalesce(s.sale_id, t.sale_id) AS sale_id,
       CASE WHEN t.sale_id IS NULL THEN 'missing' WHEN s.sale_id IS NULL THEN 'deleted'
            ELSE 'stale' END AS finding,
       CASE WHEN finding = 'stale' THEN concat_ws(',',
           if(s.sale_date IS DISTINCT FROM t.sale_date, 'sale_date', NULL),
           if(s.region IS DISTINCT FROM t.region, 'region', NULL),
           if(s.product_name IS DISTINCT FROM t.product_name, 'product_name', NULL),
           if(s.net_amount IS DISTINCT FROM t.net_amount, 'net_amount', NULL),
           if(s.status IS DISTINCT FROM t.status, 'status', NULL),
           if(s.updated_at IS DISTINCT FROM t.updated_at, 'updated_at', NULL)
       ) END AS differing_columns,
       s.net_amount AS source_amount, t.net_amount AS target_amount
FROM source_sales s FULL JOIN incremental_upsert t ON t.sale_id = s.sale_id
WHERE differing_columns IS DISTINCT FROM ''
