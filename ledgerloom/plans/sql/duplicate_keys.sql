SELECT order_id, CAST(sum(n) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS distinct_versions,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
FROM (SELECT order_id, customer_id, product_id, store_id, order_date, quantity, amount, order_status, order_type, updated_at, batch_date, count(*) AS n FROM src_orders GROUP BY order_id, customer_id, product_id, store_id, order_date, quantity, amount, order_status, order_type, updated_at, batch_date)
GROUP BY order_id HAVING sum(n) > 1
