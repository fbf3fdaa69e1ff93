-- include: _staging
-- include: _quarantine
-- include: _dimensions
-- include: _fact

SELECT s.region, p.category, CAST(sum(f.amount) AS DECIMAL(24,2)) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fact f JOIN dim_store s USING (store_key) JOIN dim_product p USING (product_key)
GROUP BY s.region, p.category
ORDER BY total_sales DESC, s.region ASC NULLS LAST, p.category ASC NULLS LAST
