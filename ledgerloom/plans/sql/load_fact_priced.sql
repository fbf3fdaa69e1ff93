-- include: _staging
-- include: _quarantine
-- include: _dimensions
-- include: _fact

SELECT row_number() OVER (ORDER BY l.order_id, l.line_number, p.product_key, l.quantity, l.unit_price) AS sales_key,
       l.order_id, l.line_number, f.customer_key, p.product_key, f.store_key, f.date_key, l.quantity, l.unit_price,
       CAST(l.quantity * l.unit_price AS DECIMAL(21,2)) AS sales_amount, TIMESTAMP '2026-03-01 02:00:00' AS load_date
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN fact f ON f.order_id = l.order_id
JOIN dim_product p ON p.product_id = l.product_id
WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL
