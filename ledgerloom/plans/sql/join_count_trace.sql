WITH done AS (SELECT * FROM src_orders WHERE lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) = 'completed'),
j1 AS (SELECT d.product_id FROM done d JOIN src_customers c ON c.customer_id = d.customer_id),
j2 AS (SELECT 1 FROM j1 JOIN src_products p ON p.product_id = j1.product_id)
SELECT 1 AS step_no, 'base' AS step, CAST(count(*) AS BIGINT) AS row_count FROM src_orders
UNION ALL SELECT 2, 'completed', count(*) FROM done
UNION ALL SELECT 3, 'join_customers', count(*) FROM j1
UNION ALL SELECT 4, 'join_products', count(*) FROM j2
