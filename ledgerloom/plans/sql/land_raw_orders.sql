SELECT CAST(order_id AS VARCHAR) AS order_id, CAST(customer_id AS VARCHAR) AS customer_id, CAST(product_id AS VARCHAR) AS product_id, CAST(store_id AS VARCHAR) AS store_id, CAST(order_date AS VARCHAR) AS order_date, CAST(quantity AS VARCHAR) AS quantity, CAST(amount AS VARCHAR) AS amount, CAST(order_status AS VARCHAR) AS order_status, CAST(order_type AS VARCHAR) AS order_type, strftime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at, CAST(batch_date AS VARCHAR) AS batch_date, TIMESTAMP '2026-03-01 02:00:00' AS load_date FROM src_orders
