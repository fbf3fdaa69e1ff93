SELECT 'src_orders.customer_id' AS child, 'src_customers' AS parent, CAST(count(*) AS BIGINT) AS violations, CAST(count(DISTINCT customer_id) AS BIGINT) AS missing_keys
FROM src_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM src_customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'src_orders.product_id' AS child, 'src_products' AS parent, CAST(count(*) AS BIGINT) AS violations, CAST(count(DISTINCT product_id) AS BIGINT) AS missing_keys
FROM src_orders WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM src_products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'src_orders.store_id' AS child, 'src_stores' AS parent, CAST(count(*) AS BIGINT) AS violations, CAST(count(DISTINCT store_id) AS BIGINT) AS missing_keys
FROM src_orders WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM src_stores WHERE store_id IS NOT NULL)
UNION ALL SELECT 'order_lines.order_id' AS child, 'src_orders' AS parent, CAST(count(*) AS BIGINT) AS violations, CAST(count(DISTINCT order_id) AS BIGINT) AS missing_keys
FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM src_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'order_lines.product_id' AS child, 'src_products' AS parent, CAST(count(*) AS BIGINT) AS violations, CAST(count(DISTINCT product_id) AS BIGINT) AS missing_keys
FROM order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM src_products WHERE product_id IS NOT NULL)
