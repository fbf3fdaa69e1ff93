SELECT 'src_orders' AS table_name, 'order_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE order_id IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT order_id) AS BIGINT) AS unique_count FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE customer_id IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_count FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'product_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE product_id IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_count FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'store_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE store_id IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE store_id IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT store_id) AS BIGINT) AS unique_count FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'order_date' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE order_date IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT order_date) AS BIGINT) AS unique_count FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'quantity' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE quantity IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT quantity) AS BIGINT) AS unique_count FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'amount' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE amount IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT amount) AS BIGINT) AS unique_count FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'order_status' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE order_status IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT order_status) AS BIGINT) AS unique_count FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'order_type' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE order_type IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE order_type IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT order_type) AS BIGINT) AS unique_count FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'updated_at' AS column_name, 'timestamp_ntz' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE updated_at IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT updated_at) AS BIGINT) AS unique_count FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'batch_date' AS column_name, 'date' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE batch_date IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE batch_date IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT batch_date) AS BIGINT) AS unique_count FROM src_orders
UNION ALL SELECT 'src_customers' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE customer_id IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_count FROM src_customers
UNION ALL SELECT 'src_customers' AS table_name, 'customer_name' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE customer_name IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT customer_name) AS BIGINT) AS unique_count FROM src_customers
UNION ALL SELECT 'src_customers' AS table_name, 'email' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE email IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT email) AS BIGINT) AS unique_count FROM src_customers
UNION ALL SELECT 'src_customers' AS table_name, 'city' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE city IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT city) AS BIGINT) AS unique_count FROM src_customers
UNION ALL SELECT 'src_customers' AS table_name, 'country' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE country IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT country) AS BIGINT) AS unique_count FROM src_customers
UNION ALL SELECT 'src_customers' AS table_name, 'updated_at' AS column_name, 'timestamp_ntz' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE updated_at IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT updated_at) AS BIGINT) AS unique_count FROM src_customers
UNION ALL SELECT 'src_products' AS table_name, 'product_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE product_id IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_count FROM src_products
UNION ALL SELECT 'src_products' AS table_name, 'product_name' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE product_name IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT product_name) AS BIGINT) AS unique_count FROM src_products
UNION ALL SELECT 'src_products' AS table_name, 'category' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE category IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT category) AS BIGINT) AS unique_count FROM src_products
UNION ALL SELECT 'src_products' AS table_name, 'brand' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE brand IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE brand IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT brand) AS BIGINT) AS unique_count FROM src_products
UNION ALL SELECT 'src_products' AS table_name, 'price' AS column_name, 'decimal(12,2)' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE price IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT price) AS BIGINT) AS unique_count FROM src_products
UNION ALL SELECT 'src_products' AS table_name, 'is_active' AS column_name, 'boolean' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE is_active IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE is_active IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT is_active) AS BIGINT) AS unique_count FROM src_products
UNION ALL SELECT 'src_products' AS table_name, 'updated_at' AS column_name, 'timestamp_ntz' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE updated_at IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT updated_at) AS BIGINT) AS unique_count FROM src_products
UNION ALL SELECT 'src_stores' AS table_name, 'store_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE store_id IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE store_id IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT store_id) AS BIGINT) AS unique_count FROM src_stores
UNION ALL SELECT 'src_stores' AS table_name, 'store_name' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE store_name IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE store_name IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT store_name) AS BIGINT) AS unique_count FROM src_stores
UNION ALL SELECT 'src_stores' AS table_name, 'region' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE region IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT region) AS BIGINT) AS unique_count FROM src_stores
UNION ALL SELECT 'src_stores' AS table_name, 'city' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE city IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT city) AS BIGINT) AS unique_count FROM src_stores
UNION ALL SELECT 'src_stores' AS table_name, 'updated_at' AS column_name, 'timestamp_ntz' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE updated_at IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS null_percentage,
       CAST(count(DISTINCT updated_at) AS BIGINT) AS unique_count FROM src_stores
