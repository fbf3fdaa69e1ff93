SELECT 'OrderId' AS "Column", CAST(count(*) FILTER (WHERE OrderId IS NULL) AS BIGINT) AS NullCount FROM sales_feed
UNION ALL SELECT 'CustomerId' AS "Column", CAST(count(*) FILTER (WHERE CustomerId IS NULL) AS BIGINT) AS NullCount FROM sales_feed
UNION ALL SELECT 'OrderDate' AS "Column", CAST(count(*) FILTER (WHERE OrderDate IS NULL) AS BIGINT) AS NullCount FROM sales_feed
UNION ALL SELECT 'Amount' AS "Column", CAST(count(*) FILTER (WHERE Amount IS NULL) AS BIGINT) AS NullCount FROM sales_feed
UNION ALL SELECT 'City' AS "Column", CAST(count(*) FILTER (WHERE City IS NULL) AS BIGINT) AS NullCount FROM sales_feed
UNION ALL SELECT 'PaymentMode' AS "Column", CAST(count(*) FILTER (WHERE PaymentMode IS NULL) AS BIGINT) AS NullCount FROM sales_feed
UNION ALL SELECT 'Channel' AS "Column", CAST(count(*) FILTER (WHERE Channel IS NULL) AS BIGINT) AS NullCount FROM sales_feed
UNION ALL SELECT 'line_no' AS "Column", CAST(count(*) FILTER (WHERE line_no IS NULL) AS BIGINT) AS NullCount FROM sales_feed
