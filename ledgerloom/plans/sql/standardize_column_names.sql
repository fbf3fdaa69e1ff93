SELECT OrderId AS order_id, CustomerId AS customer_id, OrderDate AS order_date, Amount AS amount, City AS city,
       PaymentMode AS payment_mode, Channel AS channel, line_no FROM sales_feed
