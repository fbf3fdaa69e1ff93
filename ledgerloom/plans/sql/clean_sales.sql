SELECT OrderId, CustomerId, OrderDate, Amount, City, PaymentMode, Channel, line_no,
       CAST(Amount * 0.18 AS DECIMAL(16,4)) AS TaxAmount
FROM (
    SELECT OrderId, CustomerId, OrderDate, CASE WHEN regexp_full_match(regexp_replace(Amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Amount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END AS Amount, City, PaymentMode, Channel, line_no
    FROM (SELECT *, row_number() OVER (PARTITION BY OrderId, CustomerId, OrderDate, Amount, City, PaymentMode, Channel ORDER BY line_no) AS rn FROM sales_feed)
    WHERE rn = 1)
WHERE Amount > 0
