staged_distinct AS (
    SELECT DISTINCT order_id, customer_id, product_id, store_id, order_date, quantity, amount, order_status,
           order_type, updated_at, batch_date
    FROM stg_orders
),
classified AS (
    SELECT o.*,
           CASE
               WHEN coalesce(CASE WHEN regexp_full_match(regexp_replace(o.order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(o.order_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(o.order_date, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(o.order_date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(o.order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(regexp_replace(o.order_date, '^\s+|\s+$', '', 'g'), '%Y/%m/%d') AS DATE) END) IS NULL THEN 'Invalid order date'
               WHEN CASE WHEN regexp_full_match(regexp_replace(o.quantity, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?') AND TRY_CAST(regexp_replace(o.quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) = floor(TRY_CAST(regexp_replace(o.quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(regexp_replace(o.quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(regexp_replace(o.quantity, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?') AND TRY_CAST(regexp_replace(o.quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) = floor(TRY_CAST(regexp_replace(o.quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(regexp_replace(o.quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) AS INTEGER) END <= 0 THEN 'Invalid quantity'
               WHEN o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM src_customers WHERE customer_id IS NOT NULL) THEN 'Customer not found'
               WHEN o.product_id IS NULL OR o.product_id NOT IN (SELECT product_id FROM src_products WHERE product_id IS NOT NULL) THEN 'Product not found'
               WHEN o.store_id IS NULL OR o.store_id NOT IN (SELECT store_id FROM src_stores WHERE store_id IS NOT NULL) THEN 'Store not found'
               WHEN CASE WHEN regexp_full_match(regexp_replace(o.amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(o.amount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END IS NULL OR CASE WHEN regexp_full_match(regexp_replace(o.amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(o.amount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END < 0 THEN 'Invalid amount'
           END AS rejection_reason
    FROM staged_distinct o
),
valid AS (
    SELECT *, coalesce(CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y/%m/%d') AS DATE) END) AS order_date_parsed, CASE WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?') AND TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) = floor(TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) AS INTEGER) END AS quantity_parsed,
           CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END AS amount_parsed
    FROM classified WHERE rejection_reason IS NULL
),
rejected AS (
    SELECT order_id, customer_id, product_id, store_id, order_date, quantity, amount, order_status, updated_at,
           batch_date, rejection_reason, TIMESTAMP '2026-03-01 02:00:00' AS rejected_at
    FROM classified WHERE rejection_reason IS NOT NULL
)
