SELECT 'order_id' AS column_name, CAST(count(order_id) AS BIGINT) AS non_null, CAST(count(order_id) * 8 AS BIGINT) AS bytes FROM src_orders
UNION ALL SELECT 'customer_id' AS column_name, CAST(count(customer_id) AS BIGINT) AS non_null, CAST(count(customer_id) * 8 AS BIGINT) AS bytes FROM src_orders
UNION ALL SELECT 'product_id' AS column_name, CAST(count(product_id) AS BIGINT) AS non_null, CAST(count(product_id) * 8 AS BIGINT) AS bytes FROM src_orders
UNION ALL SELECT 'store_id' AS column_name, CAST(count(store_id) AS BIGINT) AS non_null, CAST(count(store_id) * 8 AS BIGINT) AS bytes FROM src_orders
UNION ALL SELECT 'order_date' AS column_name, CAST(count(order_date) AS BIGINT) AS non_null, CAST(coalesce(sum(octet_length(encode(order_date))), 0) AS BIGINT) AS bytes FROM src_orders
UNION ALL SELECT 'quantity' AS column_name, CAST(count(quantity) AS BIGINT) AS non_null, CAST(coalesce(sum(octet_length(encode(quantity))), 0) AS BIGINT) AS bytes FROM src_orders
UNION ALL SELECT 'amount' AS column_name, CAST(count(amount) AS BIGINT) AS non_null, CAST(coalesce(sum(octet_length(encode(amount))), 0) AS BIGINT) AS bytes FROM src_orders
UNION ALL SELECT 'order_status' AS column_name, CAST(count(order_status) AS BIGINT) AS non_null, CAST(coalesce(sum(octet_length(encode(order_status))), 0) AS BIGINT) AS bytes FROM src_orders
UNION ALL SELECT 'order_type' AS column_name, CAST(count(order_type) AS BIGINT) AS non_null, CAST(coalesce(sum(octet_length(encode(order_type))), 0) AS BIGINT) AS bytes FROM src_orders
UNION ALL SELECT 'updated_at' AS column_name, CAST(count(updated_at) AS BIGINT) AS non_null, CAST(count(updated_at) * 8 AS BIGINT) AS bytes FROM src_orders
UNION ALL SELECT 'batch_date' AS column_name, CAST(count(batch_date) AS BIGINT) AS non_null, CAST(count(batch_date) * 4 AS BIGINT) AS bytes FROM src_orders
