-- uses: clean_orders
WITH units AS (
    SELECT order_id, product_id, net_amount,
           (sign(net_amount) * ((abs(net_amount) * 200 + quantity::BIGINT)::HUGEINT
               // nullif(2 * quantity::BIGINT, 0)) * 0.01)::DECIMAL(18, 2) AS unit_amount
    FROM clean_orders
    WHERE quantity > 0
), quartiles AS (
    SELECT product_id,
           list(unit_amount ORDER BY unit_amount)[(count(*) + 3) // 4] AS lower_quartile,
           list(unit_amount ORDER BY unit_amount)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM units
    GROUP BY 1
    HAVING count(*) >= 20
)
SELECT units.*, lower_quartile, upper_quartile,
       CASE WHEN unit_amount > upper_quartile + 3 * (upper_quartile - lower_quartile) THEN 'high'
            WHEN unit_amount < lower_quartile - 3 * (upper_quartile - lower_quartile) THEN 'low'
       END AS direction
FROM units JOIN quartiles USING (product_id)
WHERE direction IS NOT NULL
