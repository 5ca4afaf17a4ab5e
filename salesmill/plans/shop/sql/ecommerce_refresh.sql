-- uses: exported_orders as shop_orders, exported_customers as shop_customers
-- uses: exported_products as shop_products
-- uses: monthly_revenue, segment_ranking, product_ranking, state_running_revenue
SELECT dataset, row_count, revenue::DECIMAL(28, 2) AS revenue
FROM (
    SELECT 'shop_orders', count(*), sum(net_amount) FROM shop_orders
    UNION ALL SELECT 'shop_customers', count(*), NULL FROM shop_customers
    UNION ALL SELECT 'shop_products', count(*), NULL FROM shop_products
    UNION ALL SELECT 'clean_orders', count(*), sum(net_amount) FROM clean_orders
    UNION ALL SELECT 'clean_customers', count(*), NULL FROM clean_customers
    UNION ALL SELECT 'clean_products', count(*), NULL FROM clean_products
    UNION ALL SELECT 'sales_master', count(*), sum(net_amount) FROM sales_master
    UNION ALL SELECT 'monthly_revenue', count(*), sum(total_revenue) FROM monthly_revenue
    UNION ALL SELECT 'segment_ranking', count(*), sum(total_revenue) FROM segment_ranking
    UNION ALL SELECT 'product_ranking', count(*), sum(total_revenue) FROM product_ranking
    UNION ALL
    SELECT 'state_running_revenue', count(*), sum(total_revenue) FROM state_running_revenue
) AS stages (dataset, row_count, revenue)
