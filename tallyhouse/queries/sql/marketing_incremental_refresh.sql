WITH old_sales AS (
    SELECT * FROM ventas WHERE landed_at < TIMESTAMP '2025-11-10'
), earlier AS (
    WITH ventas AS (SELECT * FROM old_sales) SELECT * FROM ${mart_marketing}
)
SELECT m.ciudad, m.distribuidor, m.producto, m.provincia, m.semana_inicio, m.monto_total,
    m.venta_unidades_total, e.monto_total AS previous_monto,
    e.venta_unidades_total AS previous_unidades,
    CASE
        WHEN e.distribuidor IS NULL THEN 'new'
        WHEN m.monto_total IS DISTINCT FROM e.monto_total
            OR m.venta_unidades_total IS DISTINCT FROM e.venta_unidades_total THEN 'restated'
        ELSE 'unchanged'
    END AS change_kind
FROM ${mart_marketing} m
LEFT JOIN earlier e ON m.distribuidor = e.distribuidor AND m.semana_inicio = e.semana_inicio
    AND m.ciudad IS NOT DISTINCT FROM e.ciudad AND m.provincia IS NOT DISTINCT FROM e.provincia
    AND m.producto IS NOT DISTINCT FROM e.producto
