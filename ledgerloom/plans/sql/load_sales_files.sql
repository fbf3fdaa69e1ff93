SELECT * FROM sales_feed WHERE Channel IS DISTINCT FROM 'Phone'
