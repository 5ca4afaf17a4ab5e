-- uses: region_monthly_revenue, top_products, rep_scorecard, segment_summary
SELECT dataset, row_count, revenue::DECIMAL(28, 2) AS revenue
FROM (
    SELECT 'retail_sales', count(*), sum(net_amount) FROM retail_sales
    UNION ALL SELECT 'clean_sales', count(*), sum(net_amount) FROM clean_sales
    UNION ALL SELECT 'top_products', count(*), sum(total_revenue) FROM top_products
    UNION ALL SELECT 'rep_scorecard', count(*), sum(total_revenue) FROM rep_scorecard
    UNION ALL SELECT 'segment_summary', count(*), sum(total_revenue) FROM segment_summary
    UNION ALL
    SELECT 'region_monthly_revenue', count(*), sum(total_revenue) FROM region_monthly_revenue
) AS stages (dataset, row_count, revenue)
