-- uses: sales_master
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       sum(net_amount)::DECIMAL(28, 2) AS master_revenue,
       sum(if(customer_segment <> 'Unknown', 0, net_amount))::DECIMAL(28, 2)
           AS outside_segment_report,
       sum(if(product_name <> 'Unknown', 0, net_amount))::DECIMAL(28, 2) AS outside_product_report,
       sum(if(shipping_state <> 'Unknown', 0, net_amount))::DECIMAL(28, 2) AS outside_state_report,
       sum(if('Unknown' NOT IN (customer_segment, product_name, shipping_state), net_amount, 0))
           ::DECIMAL(28, 2) AS in_all_reports
FROM sales_master
GROUP BY 1, 2
