SELECT 'duplicate_order_id' AS issue, CAST(count(*) FILTER (WHERE dup) AS BIGINT) AS affected_rows, CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE dup) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS percentage, 'High' AS priority FROM (SELECT sf.*, sf.OrderId IS NOT NULL AND sf.line_no > m.first_line AS dup
     FROM sales_feed sf LEFT JOIN (SELECT OrderId, min(line_no) AS first_line FROM sales_feed WHERE OrderId IS NOT NULL GROUP BY OrderId) m
     ON m.OrderId = sf.OrderId)
UNION ALL SELECT 'missing_customer_id' AS issue, CAST(count(*) FILTER (WHERE CustomerId IS NULL) AS BIGINT) AS affected_rows, CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE CustomerId IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS percentage, 'Medium' AS priority FROM (SELECT sf.*, sf.OrderId IS NOT NULL AND sf.line_no > m.first_line AS dup
     FROM sales_feed sf LEFT JOIN (SELECT OrderId, min(line_no) AS first_line FROM sales_feed WHERE OrderId IS NOT NULL GROUP BY OrderId) m
     ON m.OrderId = sf.OrderId)
UNION ALL SELECT 'duplicate_line' AS issue, CAST((SELECT count(*) FROM sales_feed) - (SELECT count(*) FROM (SELECT DISTINCT OrderId, CustomerId, OrderDate, Amount, City, PaymentMode, Channel FROM sales_feed)) AS BIGINT) AS affected_rows, CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST((SELECT count(*) FROM sales_feed) - (SELECT count(*) FROM (SELECT DISTINCT OrderId, CustomerId, OrderDate, Amount, City, PaymentMode, Channel FROM sales_feed)) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS percentage, 'High' AS priority FROM (SELECT sf.*, sf.OrderId IS NOT NULL AND sf.line_no > m.first_line AS dup
     FROM sales_feed sf LEFT JOIN (SELECT OrderId, min(line_no) AS first_line FROM sales_feed WHERE OrderId IS NOT NULL GROUP BY OrderId) m
     ON m.OrderId = sf.OrderId)
UNION ALL SELECT 'invalid_amount' AS issue, CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(Amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?'), FALSE)) AS BIGINT) AS affected_rows, CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(Amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?'), FALSE)) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS percentage, 'High' AS priority FROM (SELECT sf.*, sf.OrderId IS NOT NULL AND sf.line_no > m.first_line AS dup
     FROM sales_feed sf LEFT JOIN (SELECT OrderId, min(line_no) AS first_line FROM sales_feed WHERE OrderId IS NOT NULL GROUP BY OrderId) m
     ON m.OrderId = sf.OrderId)
UNION ALL SELECT 'negative_amount' AS issue, CAST(count(*) FILTER (WHERE CASE WHEN regexp_full_match(regexp_replace(Amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Amount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END < 0) AS BIGINT) AS affected_rows, CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE CASE WHEN regexp_full_match(regexp_replace(Amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Amount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END < 0) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS percentage, 'Medium' AS priority FROM (SELECT sf.*, sf.OrderId IS NOT NULL AND sf.line_no > m.first_line AS dup
     FROM sales_feed sf LEFT JOIN (SELECT OrderId, min(line_no) AS first_line FROM sales_feed WHERE OrderId IS NOT NULL GROUP BY OrderId) m
     ON m.OrderId = sf.OrderId)
UNION ALL SELECT 'invalid_date' AS issue, CAST(count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '%Y/%m/%d') AS DATE) END) IS NULL) AS BIGINT) AS affected_rows, CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '%Y/%m/%d') AS DATE) END) IS NULL) AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS percentage, 'High' AS priority FROM (SELECT sf.*, sf.OrderId IS NOT NULL AND sf.line_no > m.first_line AS dup
     FROM sales_feed sf LEFT JOIN (SELECT OrderId, min(line_no) AS first_line FROM sales_feed WHERE OrderId IS NOT NULL GROUP BY OrderId) m
     ON m.OrderId = sf.OrderId)
UNION ALL SELECT 'missing_city' AS issue, CAST(count(*) FILTER (WHERE City IS NULL OR regexp_replace(City, '^\s+|\s+$', '', 'g') = '') AS BIGINT) AS affected_rows, CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round_even(CAST(count(*) FILTER (WHERE City IS NULL OR regexp_replace(City, '^\s+|\s+$', '', 'g') = '') AS DECIMAL(38,10)) * 100 / count(*), 2) END AS DECIMAL(5,2)) AS percentage, 'Low' AS priority FROM (SELECT sf.*, sf.OrderId IS NOT NULL AND sf.line_no > m.first_line AS dup
     FROM sales_feed sf LEFT JOIN (SELECT OrderId, min(line_no) AS first_line FROM sales_feed WHERE OrderId IS NOT NULL GROUP BY OrderId) m
     ON m.OrderId = sf.OrderId)
