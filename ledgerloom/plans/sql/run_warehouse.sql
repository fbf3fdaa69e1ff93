-- include: _staging
-- include: _quarantine
-- include: _dimensions
-- include: _fact

SELECT * FROM (VALUES
    ('stg_orders', (SELECT count(*) FROM stg_orders)),
    ('stg_customers', (SELECT count(*) FROM stg_customers)),
    ('stg_products', (SELECT count(*) FROM stg_products)),
    ('stg_stores', (SELECT count(*) FROM stg_stores)),
    ('rejected_orders', (SELECT count(*) FROM rejected)),
    ('dim_customer', (SELECT count(*) FROM dim_customer)),
    ('dim_product', (SELECT count(*) FROM dim_product)),
    ('dim_store', (SELECT count(*) FROM dim_store)),
    ('dim_date', (SELECT count(*) FROM dim_date)),
    ('fct_sales', (SELECT count(*) FROM fact))) AS t(table_name, record_count)
