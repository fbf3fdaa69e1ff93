-- include: _staging
-- include: _quarantine
-- include: _dimensions
-- include: _fact

SELECT d.year, d.month, CAST(sum(f.amount) AS DECIMAL(24,2)) AS total_sales, CAST(count(*) AS BIGINT) AS order_count
FROM fact f JOIN dim_date d USING (date_key)
GROUP BY d.year, d.month ORDER BY d.year, d.month
