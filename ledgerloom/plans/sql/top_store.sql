-- include: _staging
-- include: _quarantine
-- include: _dimensions
-- include: _fact

SELECT s.store_id, s.store_name, CAST(sum(f.amount) AS DECIMAL(24,2)) AS total_sales
FROM fact f JOIN dim_store s USING (store_key)
GROUP BY s.store_id, s.store_name ORDER BY total_sales DESC, s.store_id LIMIT 1
