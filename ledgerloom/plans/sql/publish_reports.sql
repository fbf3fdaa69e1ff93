-- include: _staging
-- include: _quarantine
-- include: _dimensions
-- include: _fact
WITH star AS (
    SELECT f.amount, f.date_key, s.region, s.store_id, p.category, c.customer_id, c.customer_name, c.city
    FROM fact f JOIN dim_store s USING (store_key) JOIN dim_product p USING (product_key) JOIN dim_customer c USING (customer_key)
),
lines AS (
    SELECT c.country, f.date_key // 100 AS month, l.quantity * l.unit_price AS amount
    FROM (SELECT DISTINCT * FROM order_lines) l JOIN fact f USING (order_id) JOIN dim_customer c USING (customer_key)
    WHERE f.order_status = 'Completed' AND l.quantity > 0 AND l.unit_price IS NOT NULL
),
reports AS (
    SELECT 'sales_by_region_category' AS report_name, true AS whole, sum(amount) AS amount FROM star GROUP BY region, category
    UNION ALL SELECT 'customer_sales', true, sum(amount) FROM star GROUP BY customer_name, city
    UNION ALL SELECT 'sales_by_category', true, sum(amount) FROM star GROUP BY category
    UNION ALL SELECT 'sales_by_month', true, sum(amount) FROM star GROUP BY date_key // 100
    UNION ALL SELECT 'profit_by_region', true, sum(amount) FROM star GROUP BY region
    UNION ALL SELECT 'monthly_sales_summary', NULL, sum(amount) FROM lines GROUP BY country, month
    UNION ALL (SELECT 'top_store', NULL, sum(amount) FROM star GROUP BY store_id ORDER BY 3 DESC LIMIT 1)
    UNION ALL (SELECT 'top_recent_customers', NULL, sum(amount) FROM star WHERE date_key BETWEEN 20250701 AND 20251231
               GROUP BY customer_id ORDER BY 3 DESC LIMIT 5)
)
SELECT report_name, count(*) AS record_count, CAST(sum(amount) AS DECIMAL(24,2)) AS total_sales, bool_and(whole) AS reconciled
FROM reports GROUP BY report_name
