-- uses: clean_orders, clean_products, clean_sales
SELECT product_name, date_trunc('month', sold_on)::DATE AS month_start,
       count(*) FILTER (in_shop) AS shop_order_count,
       count(*) FILTER (NOT in_shop) AS retail_sale_count,
       sum(if(in_shop, net_amount, 0))::DECIMAL(28, 2) AS shop_revenue,
       sum(if(in_shop, 0, net_amount))::DECIMAL(28, 2) AS retail_revenue,
       shop_revenue::DOUBLE / nullif(sum(net_amount), 0) AS shop_share
FROM (
    SELECT upper(trim(product_name, ' ')), order_date, net_amount, true
    FROM clean_orders JOIN clean_products USING (product_id)
    UNION ALL
    SELECT product_name, sale_date, net_amount, false FROM clean_sales
) AS sold (product_name, sold_on, net_amount, in_shop)
GROUP BY 1, 2
