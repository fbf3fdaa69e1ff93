SELECT 'customer_id' AS column_name, 'not_null' AS "check", CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM src_customers
UNION ALL SELECT 'customer_name', 'not_null', count(*) FILTER (WHERE customer_name IS NULL) FROM src_customers
UNION ALL SELECT 'customer_name', 'max_length', count(*) FILTER (WHERE length(customer_name) > 150) FROM src_customers
UNION ALL SELECT 'email', 'not_null', count(*) FILTER (WHERE email IS NULL) FROM src_customers
UNION ALL SELECT 'email', 'max_length', count(*) FILTER (WHERE length(email) > 255) FROM src_customers
UNION ALL SELECT 'city', 'max_length', count(*) FILTER (WHERE length(city) > 100) FROM src_customers
UNION ALL SELECT 'country', 'max_length', count(*) FILTER (WHERE length(country) > 100) FROM src_customers
UNION ALL SELECT 'updated_at', 'not_null', count(*) FILTER (WHERE updated_at IS NULL) FROM src_customers
