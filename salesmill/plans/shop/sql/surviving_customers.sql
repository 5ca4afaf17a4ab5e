SELECT *
FROM shop_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY first_name, last_name, city, state, customer_segment, gender, email,
             registration_date, is_active, age, phone
) = 1
