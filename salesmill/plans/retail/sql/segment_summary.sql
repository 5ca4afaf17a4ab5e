-- uses: clean_sales
SELECT customer_segment, count(*) AS total_orders, sum(net_amount)::DECIMAL(28, 2) AS total_revenue,
       (sign(total_revenue) * ((abs(total_revenue) * 200 + total_orders)::HUGEINT
           // nullif(2 * total_orders, 0)) * 0.01)::DECIMAL(18, 2) AS avg_order_value,
       (sign(sum(discount_pct)) * ((abs(sum(discount_pct)) * 200 + count(discount_pct))::HUGEINT
           // nullif(2 * count(discount_pct), 0)) * 0.01)::DECIMAL(18, 2) AS avg_discount
FROM clean_sales
GROUP BY 1
ORDER BY 3 DESC, 1 NULLS FIRST
