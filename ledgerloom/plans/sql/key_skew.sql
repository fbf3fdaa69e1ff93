SELECT 'customer_id' AS column_name, CAST(arg_max(v, (n, -v)) AS BIGINT) AS top_value,
       CASE WHEN sum(n) > 0 THEN max(n) / sum(n) END AS top_share, CAST(count(*) AS BIGINT) AS distinct_values,
       coalesce(max(n) / sum(n) >= 0.8, FALSE) AS skewed
FROM (SELECT customer_id AS v, count(*) AS n FROM src_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
UNION ALL SELECT 'product_id' AS column_name, CAST(arg_max(v, (n, -v)) AS BIGINT) AS top_value,
       CASE WHEN sum(n) > 0 THEN max(n) / sum(n) END AS top_share, CAST(count(*) AS BIGINT) AS distinct_values,
       coalesce(max(n) / sum(n) >= 0.8, FALSE) AS skewed
FROM (SELECT product_id AS v, count(*) AS n FROM src_orders WHERE product_id IS NOT NULL GROUP BY product_id)
UNION ALL SELECT 'store_id' AS column_name, CAST(arg_max(v, (n, -v)) AS BIGINT) AS top_value,
       CASE WHEN sum(n) > 0 THEN max(n) / sum(n) END AS top_share, CAST(count(*) AS BIGINT) AS distinct_values,
       coalesce(max(n) / sum(n) >= 0.8, FALSE) AS skewed
FROM (SELECT store_id AS v, count(*) AS n FROM src_orders WHERE store_id IS NOT NULL GROUP BY store_id)
