-- include: _staging
-- include: _dimensions
SELECT * FROM dim_customer
