SELECT * FROM sales_feed
