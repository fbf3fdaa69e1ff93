SELECT PaymentMode AS value, CAST(count(*) AS BIGINT) AS count FROM sales_feed WHERE PaymentMode IS NOT NULL
GROUP BY PaymentMode ORDER BY count DESC, value
