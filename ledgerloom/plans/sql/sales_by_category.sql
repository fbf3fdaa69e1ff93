-- include: _staging
-- include: _quarantine
-- include: _dimensions
-- include: _fact

SELECT p.category, CAST(sum(f.amount) AS DECIMAL(24,2)) AS total_sales
FROM fact f JOIN dim_product p USING (product_key)
GROUP BY p.category ORDER BY total_sales DESC, p.category ASC NULLS LAST
