SELECT min(d) AS min_order_date, max(d) AS max_order_date, CAST(count(*) FILTER (WHERE d IS NULL) AS BIGINT) AS unparsed_dates,
       min(batch_date) AS min_batch_date, max(batch_date) AS max_batch_date
FROM (SELECT coalesce(CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y/%m/%d') AS DATE) END) AS d, batch_date FROM src_orders)
