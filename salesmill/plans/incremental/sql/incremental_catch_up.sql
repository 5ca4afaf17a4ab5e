-- uses: pending_sales
SELECT updated_at::DATE AS batch_date,
       coalesce(lag(max(updated_at)) OVER (ORDER BY batch_date), (FROM sales_mark)) AS lower_mark,
       max(updated_at) AS upper_mark, count(*) AS slice_rows,
       count(*) FILTER (is_new) AS appended_rows,
       coalesce(sum(net_amount) FILTER (is_new), 0)::DECIMAL(28, 2) AS appended_amount
FROM pending_sales
GROUP BY 1
