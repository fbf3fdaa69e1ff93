WITH v AS (SELECT CASE WHEN regexp_full_match(regexp_replace(Amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Amount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END AS a FROM sales_feed WHERE CASE WHEN regexp_full_match(regexp_replace(Amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Amount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END IS NOT NULL)
SELECT 'count' AS stat, CAST(count(a) AS DOUBLE) AS value FROM v
UNION ALL SELECT 'mean', avg(CAST(a AS DOUBLE)) FROM v
UNION ALL SELECT 'std', CASE WHEN count(a) >= 2 THEN stddev_samp(CAST(a AS DOUBLE)) END FROM v
UNION ALL SELECT 'min', CAST(min(a) AS DOUBLE) FROM v
UNION ALL SELECT '25%', quantile_cont(CAST(a AS DOUBLE), 0.25) FROM v
UNION ALL SELECT '50%', quantile_cont(CAST(a AS DOUBLE), 0.5) FROM v
UNION ALL SELECT '75%', quantile_cont(CAST(a AS DOUBLE), 0.75) FROM v
UNION ALL SELECT 'max', CAST(max(a) AS DOUBLE) FROM v
