-- include: _staging
SELECT * FROM stg_stores
