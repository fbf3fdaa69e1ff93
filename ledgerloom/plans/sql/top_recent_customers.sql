-- include: _staging
-- include: _quarantine
-- include: _dimensions
-- include: _fact

SELECT customer_id, total_sales, CAST(row_number() OVER (ORDER BY total_sales DESC, customer_id) AS INTEGER) AS rank
FROM (
    SELECT c.customer_id, CAST(sum(f.amount) AS DECIMAL(24,2)) AS total_sales
    FROM fact f JOIN dim_customer c USING (customer_key)
    WHERE strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d') >= DATE '2025-07-01'
      AND strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d') < DATE '2026-01-01'
    GROUP BY c.customer_id)
ORDER BY total_sales DESC, customer_id LIMIT 5
