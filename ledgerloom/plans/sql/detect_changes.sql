WITH stg AS (
    SELECT customer_id, regexp_replace(customer_name, '^\s+|\s+$', '', 'g') AS customer_name, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email, city, country, updated_at FROM src_customers),
old AS (SELECT * FROM stg WHERE updated_at < TIMESTAMP '2025-01-01 00:00:00'),
hist_tied AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY customer_name DESC NULLS LAST,
        email DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST) AS rn FROM (SELECT DISTINCT * FROM old)) WHERE rn = 1),
hist_flag AS (
    SELECT *, lag(updated_at) OVER w IS NULL OR NOT (customer_name IS NOT DISTINCT FROM lag(customer_name) OVER w
        AND email IS NOT DISTINCT FROM lag(email) OVER w AND city IS NOT DISTINCT FROM lag(city) OVER w
        AND country IS NOT DISTINCT FROM lag(country) OVER w) AS keep
    FROM hist_tied WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)),
hist AS (
    SELECT customer_id, customer_name, email, city, country, updated_at,
           lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS effective_to
    FROM hist_flag WHERE keep),
batch AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, customer_name DESC NULLS LAST,
        email DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM stg WHERE updated_at >= TIMESTAMP '2025-01-01 00:00:00')) WHERE rn = 1),
cur AS (SELECT * FROM hist WHERE effective_to IS NULL),
j AS (
    SELECT b.customer_id, c.customer_id IS NOT NULL AS found,
           list_filter([CASE WHEN b.customer_name IS DISTINCT FROM c.customer_name THEN 'customer_name' END,
                        CASE WHEN b.email IS DISTINCT FROM c.email THEN 'email' END,
                        CASE WHEN b.city IS DISTINCT FROM c.city THEN 'city' END,
                        CASE WHEN b.country IS DISTINCT FROM c.country THEN 'country' END], lambda x: x IS NOT NULL) AS diffs
    FROM batch b LEFT JOIN cur c ON c.customer_id = b.customer_id)
SELECT customer_id, CASE WHEN NOT found THEN 'new' WHEN len(diffs) > 0 THEN 'changed' ELSE 'unchanged' END AS change,
       CASE WHEN found THEN diffs ELSE [] END AS changed_columns
FROM j
