SELECT OrderId, CustomerId, CASE WHEN regexp_full_match(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(OrderDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS OrderDate, CASE WHEN regexp_full_match(regexp_replace(Amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Amount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END AS Amount,
       City, PaymentMode, Channel, line_no FROM sales_feed
