SELECT 'rows' AS metric, CAST(NULL AS VARCHAR) AS item, CAST(count(*) AS DECIMAL(20,2)) AS value FROM sales_feed
UNION ALL SELECT 'columns', NULL, 7
UNION ALL SELECT 'nulls', 'OrderId', CAST(count(*) FILTER (WHERE OrderId IS NULL) AS DECIMAL(20,2)) FROM sales_feed
UNION ALL SELECT 'nulls', 'CustomerId', CAST(count(*) FILTER (WHERE CustomerId IS NULL) AS DECIMAL(20,2)) FROM sales_feed
UNION ALL SELECT 'nulls', 'OrderDate', CAST(count(*) FILTER (WHERE OrderDate IS NULL) AS DECIMAL(20,2)) FROM sales_feed
UNION ALL SELECT 'nulls', 'Amount', CAST(count(*) FILTER (WHERE Amount IS NULL) AS DECIMAL(20,2)) FROM sales_feed
UNION ALL SELECT 'nulls', 'City', CAST(count(*) FILTER (WHERE City IS NULL) AS DECIMAL(20,2)) FROM sales_feed
UNION ALL SELECT 'nulls', 'PaymentMode', CAST(count(*) FILTER (WHERE PaymentMode IS NULL) AS DECIMAL(20,2)) FROM sales_feed
UNION ALL SELECT 'nulls', 'Channel', CAST(count(*) FILTER (WHERE Channel IS NULL) AS DECIMAL(20,2)) FROM sales_feed
UNION ALL SELECT 'duplicate_rows', NULL, (SELECT count(*) FROM sales_feed) - (SELECT count(*) FROM (SELECT DISTINCT OrderId, CustomerId, OrderDate, Amount, City, PaymentMode, Channel FROM sales_feed))
UNION ALL SELECT 'invalid_amount', NULL, count(*) FILTER (WHERE CASE WHEN regexp_full_match(regexp_replace(Amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Amount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END <= 0) FROM sales_feed
UNION ALL SELECT 'invalid_date', NULL, count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '%Y/%m/%d') AS DATE) END) IS NULL) FROM sales_feed
UNION ALL SELECT 'city_sales', City, CAST(coalesce(sum(CASE WHEN regexp_full_match(regexp_replace(Amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Amount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END), 0) AS DECIMAL(20,2)) FROM sales_feed WHERE City IS NOT NULL GROUP BY City
UNION ALL SELECT 'top_customer', CAST(CustomerId AS VARCHAR), v FROM (
    SELECT CustomerId, CAST(coalesce(sum(CASE WHEN regexp_full_match(regexp_replace(Amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Amount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END), 0) AS DECIMAL(20,2)) AS v FROM sales_feed WHERE CustomerId IS NOT NULL
    GROUP BY CustomerId ORDER BY v DESC, CustomerId LIMIT 5)
