WITH latest_orders AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, batch_date DESC, amount DESC NULLS LAST,
        customer_id DESC NULLS LAST, product_id DESC NULLS LAST, store_id DESC NULLS LAST, order_date DESC NULLS LAST,
        quantity DESC NULLS LAST, order_status DESC NULLS LAST, order_type DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM src_orders)) WHERE rn = 1),
latest_customers AS (
    SELECT * REPLACE (regexp_replace(customer_name, '^\s+|\s+$', '', 'g') AS customer_name) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC,
        customer_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST) AS rn
        FROM src_customers) WHERE rn = 1),
latest_products AS (
    SELECT * REPLACE (regexp_replace(product_name, '^\s+|\s+$', '', 'g') AS product_name) FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC,
        product_name DESC NULLS LAST, category DESC NULLS LAST, brand DESC NULLS LAST, price DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
        FROM src_products) WHERE rn = 1)
SELECT o.order_id, o.customer_id, c.customer_name, c.city, o.order_status
FROM latest_orders o JOIN latest_customers c ON c.customer_id = o.customer_id
