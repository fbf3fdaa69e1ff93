WITH v AS (SELECT DISTINCT order_id, updated_at, nullif(upper(substr(regexp_replace(order_status, '^\s+|\s+$', '', 'g'), 1, 1)) || lower(substr(regexp_replace(order_status, '^\s+|\s+$', '', 'g'), 2)), '') AS status FROM src_orders),
s AS (
    SELECT *, lag(status) OVER w AS from_status, lag(updated_at) OVER w AS from_time, row_number() OVER w AS n
    FROM v WINDOW w AS (PARTITION BY order_id ORDER BY updated_at ASC, status ASC NULLS FIRST))
SELECT order_id, from_status, status AS to_status, updated_at AS changed_at,
       epoch(updated_at - from_time) / 86400.0 AS days_since_previous
FROM s WHERE n > 1 AND status IS DISTINCT FROM from_status
