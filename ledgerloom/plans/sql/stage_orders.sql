-- include: _staging
SELECT * FROM stg_orders
