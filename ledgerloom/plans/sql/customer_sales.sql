-- include: _staging
-- include: _quarantine
-- include: _dimensions
-- include: _fact

SELECT c.customer_name, c.city, CAST(sum(f.amount) AS DECIMAL(24,2)) AS total_sales
FROM fact f JOIN dim_customer c USING (customer_key)
GROUP BY c.customer_name, c.city
ORDER BY total_sales DESC, c.customer_name ASC NULLS LAST, c.city ASC NULLS LAST
