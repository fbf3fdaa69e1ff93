-- include: _staging
-- include: _quarantine
-- include: _dimensions
-- include: _fact

WITH costs AS (
    SELECT product_id, valid_from, max(unit_cost) AS unit_cost FROM product_costs GROUP BY ALL
)
SELECT region, CAST(sum(amount) AS DECIMAL(24,2)) AS total_sales,
       CAST(sum(amount - quantity * unit_cost) AS DECIMAL(24,2)) AS total_profit,
       count(*) AS sales_count, count(*) FILTER (unit_cost IS NULL) AS sales_without_cost
FROM (
    SELECT s.region, f.amount, f.quantity,
           (SELECT arg_max(struct_pack(c := unit_cost), valid_from) FROM costs c
            WHERE c.product_id = p.product_id AND c.valid_from <= strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')).c AS unit_cost
    FROM fact f JOIN dim_store s USING (store_key) JOIN dim_product p USING (product_key))
GROUP BY region ORDER BY total_profit DESC NULLS LAST, region ASC NULLS LAST
