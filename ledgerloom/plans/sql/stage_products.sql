-- include: _staging
SELECT * FROM stg_products
