-- include: _staging
-- include: _quarantine
-- include: _dimensions
-- include: _fact

SELECT f.sales_key, f.order_id, f.order_status, f.quantity, f.amount, d.full_date, d.year, d.month,
       c.customer_id, c.customer_name, c.email, c.city, c.country, p.product_id, p.product_name, p.category, p.price,
       s.store_id, s.store_name, s.region, s.city AS store_city
FROM fact f
JOIN dim_customer c ON c.customer_key = f.customer_key AND c.is_current
JOIN dim_product p USING (product_key) JOIN dim_store s USING (store_key) JOIN dim_date d USING (date_key)
