-- uses: surviving_customers
SELECT customer_id,
       trim(array_to_string(list_transform(
           string_split(COLUMNS('^(.*_name|city|state|customer_segment|gender)$'), ' '),
           lambda word: upper(word[:1]) || lower(word[2:])
       ), ' '), ' '),
       trim(email, ' ') AS email,
       CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND registration_date NOT LIKE '0000%'
            THEN try_cast(registration_date AS DATE) END AS registration_date,
       upper(trim(is_active, ' ')) AS is_active,
       age, phone, current_timestamp AS customers_processed_at
FROM (
    SELECT * REPLACE (
        coalesce(city, 'Unknown') AS city, coalesce(customer_segment, 'Unknown') AS customer_segment
    )
    FROM surviving_customers
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
      AND upper(trim(is_active, ' ')) <> 'NO' AND age BETWEEN 18 AND 80
)
