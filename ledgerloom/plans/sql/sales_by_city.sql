SELECT City, CAST(coalesce(sum(CASE WHEN regexp_full_match(regexp_replace(Amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Amount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END), 0) AS DECIMAL(24,2)) AS total_amount FROM sales_feed
WHERE City IS NOT NULL GROUP BY City ORDER BY total_amount DESC, City
