c_rows AS (
    SELECT DISTINCT customer_id, customer_name, email, city, country, updated_at FROM stg_customers
),
c_tied AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at
                                     ORDER BY customer_name DESC NULLS LAST, email DESC NULLS LAST,
                                              city DESC NULLS LAST, country DESC NULLS LAST) AS rn
        FROM c_rows) WHERE rn = 1
),
c_flagged AS (
    SELECT *, lag(updated_at) OVER w IS NULL
              OR NOT (customer_name IS NOT DISTINCT FROM lag(customer_name) OVER w
                      AND email IS NOT DISTINCT FROM lag(email) OVER w
                      AND city IS NOT DISTINCT FROM lag(city) OVER w
                      AND country IS NOT DISTINCT FROM lag(country) OVER w) AS keep
    FROM c_tied
    WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
),
c_versions AS (
    SELECT customer_id, customer_name, email, city, country, updated_at AS effective_from,
           lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS effective_to
    FROM c_flagged WHERE keep
),
dim_customer AS (
    SELECT row_number() OVER (ORDER BY customer_id, effective_from) AS customer_key, customer_id, customer_name,
           email, city, country, effective_from, effective_to, effective_to IS NULL AS is_current
    FROM c_versions
),
dim_product AS (
    SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, product_name, category, brand, price,
           is_active
    FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id
                                     ORDER BY updated_at DESC, product_name DESC NULLS LAST, category DESC NULLS LAST,
                                              brand DESC NULLS LAST, price DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT product_id, product_name, category, brand, price, is_active, updated_at FROM stg_products))
    WHERE rn = 1
),
dim_store AS (
    SELECT row_number() OVER (ORDER BY store_id) AS store_key, store_id, store_name, region, city,
           TRUE AS is_active, TIMESTAMP '2026-03-01 02:00:00' AS created_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id
                                     ORDER BY updated_at ASC, store_name ASC NULLS FIRST, region ASC NULLS FIRST,
                                              city ASC NULLS FIRST) AS rn
        FROM (SELECT DISTINCT store_id, store_name, region, city, updated_at FROM stg_stores))
    WHERE rn = 1
),
dim_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
           CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
           CAST(quarter(d) AS INTEGER) AS quarter, monthname(d) AS month_name
    FROM (SELECT DISTINCT coalesce(CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y/%m/%d') AS DATE) END) AS d FROM src_orders) WHERE d IS NOT NULL
)
