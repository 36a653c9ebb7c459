-- The exact numbers that approx_weekly_buyers estimates.
SELECT sku, date_trunc('week', fecha_cierre)::DATE AS semana_inicio,
    count(DISTINCT cliente) AS buyers
FROM ventas
WHERE venta_unidades > 0 AND sku IS NOT NULL AND cliente IS NOT NULL AND fecha_cierre IS NOT NULL
GROUP BY sku, ROLLUP (semana_inicio)
