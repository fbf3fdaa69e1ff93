-- include: _staging
-- include: _quarantine
-- include: _dimensions
-- include: _fact

WITH bought AS (
    SELECT DISTINCT c.customer_id, make_date(date_key // 10000, date_key // 100 % 100, 1) AS month
    FROM fact f JOIN dim_customer c USING (customer_key) WHERE order_status = 'Completed'
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month, max(month) AS last_month FROM bought GROUP BY customer_id)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m.month) AS INTEGER) AS months_since, count(*) AS cohort_size,
       count(b.customer_id) AS active_customers, count(*) FILTER (last_month < m.month) AS lost_customers
FROM cohorts c JOIN (SELECT DISTINCT month FROM bought) m ON m.month >= cohort_month
LEFT JOIN bought b ON b.customer_id = c.customer_id AND b.month = m.month
GROUP BY cohort_month, m.month
