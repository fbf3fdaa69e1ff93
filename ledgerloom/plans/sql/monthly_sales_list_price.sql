-- include: _staging
-- include: _quarantine
-- include: _dimensions
-- include: _fact

SELECT make_date(CAST(f.date_key // 10000 AS INTEGER), CAST((f.date_key // 100) % 100 AS INTEGER), 1) AS sales_month,
       c.country AS region, CAST(sum(f.quantity * p.price) AS DECIMAL(24,2)) AS total_sales
FROM fact f JOIN dim_product p USING (product_key) JOIN dim_customer c USING (customer_key)
WHERE f.order_status = 'Completed'
GROUP BY 1, 2
