WITH stg AS (
    SELECT customer_id, regexp_replace(customer_name, '^\s+|\s+$', '', 'g') AS customer_name, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email, city, country, updated_at FROM src_customers),
v_tied AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY customer_name DESC NULLS LAST,
        email DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST) AS rn FROM (SELECT DISTINCT * FROM stg)) WHERE rn = 1),
v_flag AS (
    SELECT *, lag(updated_at) OVER w IS NULL OR NOT (customer_name IS NOT DISTINCT FROM lag(customer_name) OVER w
        AND email IS NOT DISTINCT FROM lag(email) OVER w AND city IS NOT DISTINCT FROM lag(city) OVER w
        AND country IS NOT DISTINCT FROM lag(country) OVER w) AS keep
    FROM v_tied WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)),
v AS (
    SELECT customer_id, customer_name, email, city, country, updated_at,
           lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS effective_to
    FROM v_flag WHERE keep),
chg AS (
    SELECT *, lag(updated_at) OVER w IS NULL OR city IS DISTINCT FROM lag(city) OVER w AS c
    FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)),
seq AS (
    SELECT customer_id, city, updated_at, lag(city) OVER (PARTITION BY customer_id ORDER BY updated_at) AS prev,
           row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
    FROM chg WHERE c)
SELECT customer_id, city AS current_city, prev AS previous_city, updated_at AS city_changed_at FROM seq WHERE rn = 1
