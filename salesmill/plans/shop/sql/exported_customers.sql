-- The table as it reads back from CSV, where empty text is null.
SELECT * REPLACE (
    nullif(first_name, '') AS first_name,
    nullif(last_name, '') AS last_name,
    nullif(city, '') AS city,
    nullif(state, '') AS state,
    nullif(customer_segment, '') AS customer_segment,
    nullif(gender, '') AS gender,
    nullif(email, '') AS email,
    nullif(registration_date, '') AS registration_date,
    nullif(is_active, '') AS is_active,
    nullif(phone, '') AS phone
)
FROM shop_customers
