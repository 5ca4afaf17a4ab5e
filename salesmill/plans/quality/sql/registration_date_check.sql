-- uses: clean_customers
SELECT customer_id, given.registration_date AS raw_value,
       if(raw_value SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}', 'calendar', 'format') AS reason
FROM clean_customers cleaned JOIN surviving_customers given USING (customer_id)
WHERE cleaned.registration_date IS NULL AND given.registration_date IS NOT NULL
