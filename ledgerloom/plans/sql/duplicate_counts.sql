SELECT 'whole_row' AS basis, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS groups
FROM (SELECT count(*) AS n FROM src_orders GROUP BY order_id, customer_id, product_id, store_id, order_date, quantity, amount, order_status, order_type, updated_at, batch_date)
UNION ALL
SELECT 'order_id', coalesce(sum(n - 1), 0), count(*) FILTER (WHERE n > 1) FROM (SELECT count(*) AS n FROM src_orders GROUP BY order_id)
