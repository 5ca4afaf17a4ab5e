-- uses: pending_sales
SELECT * FROM reporting_sales
UNION ALL
SELECT * EXCLUDE (is_new) FROM pending_sales WHERE is_new
