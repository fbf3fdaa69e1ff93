chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
                                     ORDER BY updated_at DESC, batch_date DESC, amount_parsed DESC NULLS LAST,
                                              order_status DESC NULLS LAST, order_type DESC NULLS LAST,
                                              amount DESC NULLS LAST, quantity DESC NULLS LAST,
                                              order_date DESC NULLS LAST) AS rn
        FROM valid) WHERE rn = 1
),
fact AS (
    SELECT row_number() OVER (ORDER BY o.order_id) AS sales_key, o.order_id, c.customer_key, p.product_key,
           s.store_key,
           CAST(year(o.order_date_parsed) * 10000 + month(o.order_date_parsed) * 100 + day(o.order_date_parsed) AS INTEGER) AS date_key,
           o.quantity_parsed AS quantity, o.amount_parsed AS amount, o.order_status
    FROM chosen o
    JOIN dim_customer c ON c.customer_id = o.customer_id AND c.is_current
    JOIN dim_product p ON p.product_id = o.product_id
    JOIN dim_store s ON s.store_id = o.store_id
)
