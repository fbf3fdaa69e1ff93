SELECT order_id, updated_at, a AS amount, order_type,
       CASE WHEN coalesce(lower(regexp_replace(order_type, '^\s+|\s+$', '', 'g')) = 'refund', FALSE) THEN 'refund' ELSE 'rejected' END AS decision,
       CASE WHEN coalesce(lower(regexp_replace(order_type, '^\s+|\s+$', '', 'g')) = 'refund', FALSE) THEN NULL ELSE 'Invalid amount' END AS reason
FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END AS a FROM (SELECT DISTINCT * FROM src_orders)) WHERE a < 0
