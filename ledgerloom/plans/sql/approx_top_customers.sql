SELECT customer_id, approx_rows FROM (
    SELECT customer_id, CAST(count(*) AS BIGINT) AS approx_rows, sum(count(*)) OVER () AS n
    FROM src_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
WHERE approx_rows >= n * 0.01
