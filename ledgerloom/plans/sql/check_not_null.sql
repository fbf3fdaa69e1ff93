SELECT column_name, null_count, column_name || ' has ' || null_count || ' null values' AS message FROM (
SELECT 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count FROM src_orders
UNION ALL SELECT 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count FROM src_orders
UNION ALL SELECT 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count FROM src_orders
UNION ALL SELECT 'store_id' AS column_name, CAST(count(*) FILTER (WHERE store_id IS NULL) AS BIGINT) AS null_count FROM src_orders
UNION ALL SELECT 'order_date' AS column_name, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_count FROM src_orders
UNION ALL SELECT 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_count FROM src_orders
UNION ALL SELECT 'amount' AS column_name, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_count FROM src_orders
UNION ALL SELECT 'order_status' AS column_name, CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS null_count FROM src_orders
UNION ALL SELECT 'order_type' AS column_name, CAST(count(*) FILTER (WHERE order_type IS NULL) AS BIGINT) AS null_count FROM src_orders
UNION ALL SELECT 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS null_count FROM src_orders
UNION ALL SELECT 'batch_date' AS column_name, CAST(count(*) FILTER (WHERE batch_date IS NULL) AS BIGINT) AS null_count FROM src_orders
) WHERE null_count > 0
