-- include: _staging
-- include: _quarantine
-- include: _dimensions
-- include: _fact

SELECT f.order_id, cur.customer_id, v.customer_key AS as_of_key, v.city, f.customer_key AS current_key
FROM fact f
JOIN dim_customer cur ON cur.customer_key = f.customer_key
LEFT JOIN dim_customer v
  ON v.customer_id = cur.customer_id
 AND v.effective_from <= CAST(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d') AS TIMESTAMP)
 AND (v.effective_to IS NULL OR CAST(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d') AS TIMESTAMP) < v.effective_to)
