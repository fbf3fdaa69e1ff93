SELECT 'customer_id' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE customer_id IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_count,
       arg_min(CAST(customer_id AS VARCHAR), (updated_at, customer_id, CAST(customer_id AS VARCHAR))) FILTER (WHERE customer_id IS NOT NULL) AS sample_value
FROM src_customers
UNION ALL SELECT 'customer_name' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE customer_name IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT customer_name) AS BIGINT) AS unique_count,
       arg_min(CAST(customer_name AS VARCHAR), (updated_at, customer_id, CAST(customer_name AS VARCHAR))) FILTER (WHERE customer_name IS NOT NULL) AS sample_value
FROM src_customers
UNION ALL SELECT 'email' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE email IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT email) AS BIGINT) AS unique_count,
       arg_min(CAST(email AS VARCHAR), (updated_at, customer_id, CAST(email AS VARCHAR))) FILTER (WHERE email IS NOT NULL) AS sample_value
FROM src_customers
UNION ALL SELECT 'city' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE city IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT city) AS BIGINT) AS unique_count,
       arg_min(CAST(city AS VARCHAR), (updated_at, customer_id, CAST(city AS VARCHAR))) FILTER (WHERE city IS NOT NULL) AS sample_value
FROM src_customers
UNION ALL SELECT 'country' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE country IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT country) AS BIGINT) AS unique_count,
       arg_min(CAST(country AS VARCHAR), (updated_at, customer_id, CAST(country AS VARCHAR))) FILTER (WHERE country IS NOT NULL) AS sample_value
FROM src_customers
UNION ALL SELECT 'updated_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE updated_at IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT updated_at) AS BIGINT) AS unique_count,
       arg_min(strftime(updated_at, '%Y-%m-%d %H:%M:%S'), (updated_at, customer_id, strftime(updated_at, '%Y-%m-%d %H:%M:%S'))) FILTER (WHERE updated_at IS NOT NULL) AS sample_value
FROM src_customers
