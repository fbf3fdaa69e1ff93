SELECT 'quantity_positive' AS rule, CAST(count(*) FILTER (WHERE NOT (CASE WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END > 0)) AS BIGINT) AS violations FROM src_orders
UNION ALL SELECT 'amount_non_negative', count(*) FILTER (WHERE NOT (CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END >= 0)) FROM src_orders
UNION ALL SELECT 'status_known', count(*) FILTER (WHERE NOT (lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) IN ('completed', 'pending', 'cancelled', 'returned'))) FROM src_orders
