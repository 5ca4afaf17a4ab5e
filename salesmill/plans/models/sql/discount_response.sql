-- uses: clean_sales
SELECT upper(trim(category, ' ')) AS category, count(*) AS total_orders,
       if(count(DISTINCT discount_pct) > 1, regr_slope(quantity, discount_pct), NULL) AS slope,
       avg(quantity) - slope * avg(discount_pct) AS intercept,
       if(count(DISTINCT discount_pct) > 1 AND count(DISTINCT quantity) > 1,
          corr(quantity, discount_pct) ** 2, NULL) AS r_squared
FROM clean_sales
WHERE discount_pct IS NOT NULL AND quantity IS NOT NULL
GROUP BY 1
