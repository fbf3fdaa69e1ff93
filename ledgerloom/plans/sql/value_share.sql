SELECT PaymentMode AS value, count(*) * 100.0 / sum(count(*)) OVER () AS percentage FROM sales_feed
WHERE PaymentMode IS NOT NULL GROUP BY PaymentMode ORDER BY percentage DESC, value
