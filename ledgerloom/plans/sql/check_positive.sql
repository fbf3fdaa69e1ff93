SELECT 'Amount' AS column_name, CAST(n AS BIGINT) AS invalid_count,
       CASE WHEN n > 0 THEN 'Amount has ' || n || ' invalid values' END AS message
FROM (SELECT count(*) FILTER (WHERE CASE WHEN regexp_full_match(regexp_replace(Amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Amount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END <= 0) AS n FROM sales_feed)
