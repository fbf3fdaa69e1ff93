SELECT customer_id, l.n AS left_rows, r.n AS right_rows, l.n * r.n AS joined_rows, l.n * r.n - l.n AS extra_rows
FROM (SELECT customer_id, count(*) AS n FROM src_orders WHERE customer_id IS NOT NULL GROUP BY customer_id) l
JOIN (SELECT customer_id, count(*) AS n FROM src_customers WHERE customer_id IS NOT NULL GROUP BY customer_id) r USING (customer_id)
WHERE r.n > 1
