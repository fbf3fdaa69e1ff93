-- include: _staging
-- include: _quarantine
-- include: _dimensions

, first_batch AS (SELECT order_id, min(batch_date) AS b FROM valid GROUP BY order_id),
chosen AS (
    SELECT * FROM (
        SELECT v.*, row_number() OVER (PARTITION BY v.order_id
                                     ORDER BY updated_at DESC, batch_date DESC, amount_parsed DESC NULLS LAST,
                                              order_status DESC NULLS LAST, order_type DESC NULLS LAST,
                                              amount DESC NULLS LAST, quantity DESC NULLS LAST,
                                              order_date DESC NULLS LAST) AS rn
        FROM valid v JOIN first_batch fb ON fb.order_id = v.order_id AND v.batch_date = fb.b) WHERE rn = 1
)
SELECT o.order_id, o.batch_date, o.order_status, o.amount_parsed AS amount
FROM chosen o
JOIN dim_customer c ON c.customer_id = o.customer_id AND c.is_current
JOIN dim_product p ON p.product_id = o.product_id
JOIN dim_store s ON s.store_id = o.store_id
