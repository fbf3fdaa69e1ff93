-- include: _staging
-- include: _quarantine
-- include: _dimensions
-- include: _fact

SELECT layer_name, CAST(i AS BIGINT) AS input_count, CAST(o AS BIGINT) AS output_count, CAST(r AS BIGINT) AS rejected_count,
       'SUCCESS' AS status, TIMESTAMP '2026-03-01 02:00:00' AS execution_time
FROM (VALUES
    ('Source', (SELECT count(*) FROM src_orders), (SELECT count(*) FROM src_orders), 0),
    ('Staging', (SELECT count(*) FROM src_orders), (SELECT count(*) FROM src_orders), 0),
    ('Rejected', (SELECT count(*) FROM classified), (SELECT count(*) FROM valid), (SELECT count(*) FROM rejected)),
    ('Dimensions', (SELECT count(*) FROM stg_customers) + (SELECT count(*) FROM stg_products) + (SELECT count(*) FROM stg_stores),
                   (SELECT count(*) FROM dim_customer) + (SELECT count(*) FROM dim_product) + (SELECT count(*) FROM dim_store), 0),
    ('Fact', (SELECT count(*) FROM valid), (SELECT count(*) FROM fact), 0)) AS t(layer_name, i, o, r)
