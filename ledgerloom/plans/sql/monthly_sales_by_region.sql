-- include: _staging
-- include: _quarantine
-- include: _dimensions
-- include: _fact

WITH completed AS (
    SELECT f.order_id, c.country AS region,
           make_date(CAST(f.date_key // 10000 AS INTEGER), CAST((f.date_key // 100) % 100 AS INTEGER), 1) AS sales_month
    FROM fact f JOIN dim_customer c USING (customer_key)
    WHERE f.order_status = 'Completed'
),
counted AS (
    SELECT l.order_id, l.quantity * l.unit_price AS line_value
    FROM (SELECT DISTINCT * FROM order_lines) l
    WHERE l.quantity > 0 AND l.unit_price IS NOT NULL
)
SELECT sales_month, region, CAST(sum(line_value) AS DECIMAL(22,2)) AS total_sales
FROM counted JOIN completed USING (order_id)
GROUP BY sales_month, region ORDER BY sales_month, region ASC NULLS LAST
