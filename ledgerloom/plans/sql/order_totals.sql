SELECT order_id, line_number, product_id, quantity, unit_price, CAST(quantity * unit_price AS DECIMAL(21,2)) AS order_total FROM order_lines
