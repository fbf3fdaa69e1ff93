SELECT seq, message FROM (
    SELECT 1 AS seq, count(*) FILTER (WHERE OrderId IS NULL) AS n, 'OrderId has ' || count(*) FILTER (WHERE OrderId IS NULL) || ' null values' AS message FROM sales_feed
    UNION ALL SELECT 2, count(*) FILTER (WHERE CustomerId IS NULL), 'CustomerId has ' || count(*) FILTER (WHERE CustomerId IS NULL) || ' null values' FROM sales_feed
    UNION ALL SELECT 3, count(*) FILTER (WHERE Amount IS NULL), 'Amount has ' || count(*) FILTER (WHERE Amount IS NULL) || ' null values' FROM sales_feed
    UNION ALL SELECT 4, count(*) FILTER (WHERE CASE WHEN regexp_full_match(regexp_replace(Amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Amount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END <= 0), 'Amount has ' || count(*) FILTER (WHERE CASE WHEN regexp_full_match(regexp_replace(Amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Amount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END <= 0) || ' invalid values' FROM sales_feed)
WHERE n > 0
