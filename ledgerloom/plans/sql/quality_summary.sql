SELECT 'total_rows' AS metric, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS value FROM sales_feed
UNION ALL SELECT 'total_columns', NULL, 7
UNION ALL SELECT 'duplicate_rows', NULL, (SELECT count(*) FROM sales_feed) - (SELECT count(*) FROM (SELECT DISTINCT OrderId, CustomerId, OrderDate, Amount, City, PaymentMode, Channel FROM sales_feed))
UNION ALL SELECT 'null_count', 'OrderId', count(*) FILTER (WHERE OrderId IS NULL) FROM sales_feed
UNION ALL SELECT 'null_count', 'CustomerId', count(*) FILTER (WHERE CustomerId IS NULL) FROM sales_feed
UNION ALL SELECT 'null_count', 'OrderDate', count(*) FILTER (WHERE OrderDate IS NULL) FROM sales_feed
UNION ALL SELECT 'null_count', 'Amount', count(*) FILTER (WHERE Amount IS NULL) FROM sales_feed
UNION ALL SELECT 'null_count', 'City', count(*) FILTER (WHERE City IS NULL) FROM sales_feed
UNION ALL SELECT 'null_count', 'PaymentMode', count(*) FILTER (WHERE PaymentMode IS NULL) FROM sales_feed
UNION ALL SELECT 'null_count', 'Channel', count(*) FILTER (WHERE Channel IS NULL) FROM sales_feed
