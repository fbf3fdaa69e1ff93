SELECT 'src_orders' AS table_name, (SELECT CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) FROM src_orders) AS null_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys, CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT order_id, count(*) AS n FROM src_orders GROUP BY order_id)
UNION ALL SELECT 'src_customers' AS table_name, (SELECT CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM src_customers) AS null_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys, CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT customer_id, count(*) AS n FROM src_customers GROUP BY customer_id)
UNION ALL SELECT 'src_products' AS table_name, (SELECT CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM src_products) AS null_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys, CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT product_id, count(*) AS n FROM src_products GROUP BY product_id)
UNION ALL SELECT 'src_stores' AS table_name, (SELECT CAST(count(*) FILTER (WHERE store_id IS NULL) AS BIGINT) FROM src_stores) AS null_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys, CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT store_id, count(*) AS n FROM src_stores GROUP BY store_id)
UNION ALL SELECT 'order_lines' AS table_name, (SELECT CAST(count(*) FILTER (WHERE order_id IS NULL OR line_number IS NULL) AS BIGINT) FROM order_lines) AS null_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys, CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT order_id, line_number, count(*) AS n FROM order_lines GROUP BY order_id, line_number)
