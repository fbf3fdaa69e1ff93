-- include: _staging
-- include: _quarantine
-- include: _dimensions
-- include: _fact

SELECT c.customer_name, CAST(sum(f.amount) AS DECIMAL(24,2)) AS total_amount, CAST(count(*) AS BIGINT) AS order_count
FROM fact f JOIN dim_customer c USING (customer_key)
GROUP BY c.customer_name ORDER BY total_amount DESC, c.customer_name ASC NULLS LAST
