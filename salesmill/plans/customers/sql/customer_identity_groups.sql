-- uses: clean_customers, clean_orders
WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(email) AS contact FROM clean_customers WHERE email LIKE '%@%'
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g')
    FROM clean_customers
    WHERE regexp_matches(phone, '[0-9]')
), reached (origin, customer_id) AS (
    SELECT customer_id, customer_id FROM clean_customers
    UNION
    SELECT origin, theirs.customer_id
    FROM reached JOIN contacts ours USING (customer_id) JOIN contacts theirs USING (contact)
), members AS (
    SELECT customer_id, min(origin) AS group_id, count(*) AS group_size FROM reached GROUP BY 1
)
SELECT members.*,
       coalesce(sum(sum(net_amount)) OVER (PARTITION BY group_id), 0)::DECIMAL(28, 2)
           AS group_revenue
FROM members LEFT JOIN clean_orders USING (customer_id)
GROUP BY members.customer_id, group_id, group_size
