-- uses: order_files_merge
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       count(*) FILTER (NOT is_after) AS orders_before, count(*) FILTER (is_after) AS orders_after,
       sum(if(is_after, 0, net_amount))::DECIMAL(28, 2) AS revenue_before,
       sum(if(is_after, net_amount, 0))::DECIMAL(28, 2) AS revenue_after,
       (revenue_after - revenue_before)::DECIMAL(28, 2) AS revenue_change
FROM (
    SELECT order_date, net_amount, false AS is_after FROM clean_orders
    UNION ALL
    SELECT order_date, net_amount, true FROM order_files_merge
)
GROUP BY 1, 2
HAVING orders_before <> orders_after OR revenue_before <> revenue_after
