SELECT order_id, updated_at, order_date, coalesce(CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y/%m/%d') AS DATE) END) AS parsed_date, CASE WHEN CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END IS NOT NULL THEN 'yyyy-MM-dd' WHEN CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) END IS NOT NULL THEN 'dd/MM/yyyy' WHEN CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%Y/%m/%d') AS DATE) END IS NOT NULL THEN 'yyyy/MM/dd' END AS matched_format FROM src_orders
