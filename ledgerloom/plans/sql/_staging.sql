stg_orders AS (
    SELECT order_id, customer_id, product_id, store_id, order_date, quantity, amount,
           nullif(upper(substr(regexp_replace(order_status, '^\s+|\s+$', '', 'g'), 1, 1)) || lower(substr(regexp_replace(order_status, '^\s+|\s+$', '', 'g'), 2)), '') AS order_status, nullif(lower(regexp_replace(order_type, '^\s+|\s+$', '', 'g')), '') AS order_type,
           updated_at, batch_date, TIMESTAMP '2026-03-01 02:00:00' AS processed_at
    FROM src_orders
),
stg_customers AS (
    SELECT customer_id, regexp_replace(customer_name, '^\s+|\s+$', '', 'g') AS customer_name, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email, city, country,
           updated_at, TIMESTAMP '2026-03-01 02:00:00' AS processed_at
    FROM src_customers
),
stg_products AS (
    SELECT product_id, regexp_replace(product_name, '^\s+|\s+$', '', 'g') AS product_name, nullif(array_to_string(list_transform(string_split(lower(regexp_replace(category, '^\s+|\s+$', '', 'g')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' '), '') AS category, brand, price,
           is_active, updated_at, TIMESTAMP '2026-03-01 02:00:00' AS processed_at
    FROM src_products
),
stg_stores AS (
    SELECT store_id, regexp_replace(store_name, '^\s+|\s+$', '', 'g') AS store_name, nullif(upper(substr(regexp_replace(region, '^\s+|\s+$', '', 'g'), 1, 1)) || lower(substr(regexp_replace(region, '^\s+|\s+$', '', 'g'), 2)), '') AS region, city, updated_at,
           TIMESTAMP '2026-03-01 02:00:00' AS processed_at
    FROM src_stores
)
