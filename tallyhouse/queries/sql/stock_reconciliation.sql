WITH matched AS (
    SELECT *,
        (SELECT count(*) FROM maestro m WHERE m.sucursal = s.sucursal) AS b,
        (SELECT count(*) FROM maestro m WHERE m.distribuidor = s.distribuidor) AS d,
        (SELECT count(*) FROM ${dim_product} products WHERE products.sku = s.sku) AS p
    FROM stock_periodo s
), judged AS (
    SELECT *, CASE
        WHEN (fecha_cierre BETWEEN DATE '2025-08-24' AND DATE '2025-11-17') IS NOT TRUE
            THEN 'outside_period'
        WHEN b = 0 THEN 'unknown_branch'
        WHEN d = 0 THEN 'unknown_distributor'
        WHEN sku IS NULL THEN 'no_sku'
        ELSE 'reported'
    END AS fate
    FROM matched
)
SELECT sender, fate, count(*) AS raw_rows, sum(greatest(b, 1))::BIGINT AS fact_rows,
    sum(if(fate = 'reported', b * p, 0))::BIGINT AS mart_rows
FROM judged
GROUP BY sender, fate
