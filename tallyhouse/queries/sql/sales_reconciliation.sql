WITH matched AS (
    SELECT *,
        (SELECT count(*) FROM maestro m WHERE m.sucursal = ventas.sucursal) AS b,
        (SELECT count(*) FROM maestro m WHERE m.cliente = ventas.cliente) AS c,
        (SELECT count(distribuidor) FROM maestro m WHERE m.cliente = ventas.cliente) AS d,
        (SELECT count(*) FROM ${dim_product} products WHERE products.sku = ventas.sku) AS p
    FROM ventas
), judged AS (
    SELECT *, CASE
        WHEN (fecha_cierre BETWEEN DATE '2025-08-25' AND DATE '2025-11-16') IS NOT TRUE
            THEN 'outside_period'
        WHEN c = 0 THEN 'unknown_customer'
        WHEN d = 0 THEN 'no_distributor'
        WHEN p = 0 THEN 'unknown_sku'
        ELSE 'reported'
    END AS fate, coalesce(venta_importe, 0)::DECIMAL(28, 2) AS amount
    FROM matched
)
SELECT sender, fate, count(*) AS raw_rows, sum(amount)::DECIMAL(28, 2) AS raw_amount,
    sum(greatest(b, 1) * greatest(c, 1) * greatest(p, 1))::BIGINT AS fact_rows,
    sum(amount * if(fate = 'reported', greatest(b, 1) * d * p * p, 0))::DECIMAL(28, 2)
        AS mart_amount
FROM judged
GROUP BY sender, fate
