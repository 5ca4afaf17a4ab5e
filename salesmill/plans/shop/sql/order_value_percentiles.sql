-- uses: sales_master
SELECT customer_segment, order_year, n AS total_orders,
       amounts[(25 * n + 99) // 100] AS p25, amounts[(50 * n + 99) // 100] AS p50,
       amounts[(90 * n + 99) // 100] AS p90, amounts[(99 * n + 99) // 100] AS p99
FROM (
    SELECT customer_segment, year(order_date)::INT AS order_year, count(*) AS n,
           list(net_amount ORDER BY net_amount) AS amounts
    FROM sales_master
    GROUP BY 1, 2
)
