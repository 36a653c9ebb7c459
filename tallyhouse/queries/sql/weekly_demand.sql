-- weekly_demand_forecast without its forecast.
WITH demand AS (
    SELECT sku, date_trunc('week', fecha_cierre)::DATE AS semana_inicio,
        sum(venta_unidades) AS units
    FROM ventas WHERE sku IS NOT NULL AND venta_unidades > 0 GROUP BY ALL
), ahead AS (
    SELECT sku, DATE '2025-11-17' + unnest([0, 7, 14, 21]) AS semana_inicio,
        sum(units) / 12 AS baseline_units
    FROM demand WHERE demand.semana_inicio BETWEEN DATE '2025-08-25' AND DATE '2025-11-10'
    GROUP BY sku
)
SELECT ahead.*, coalesce(units, 0)::BIGINT AS actual_units
FROM ahead LEFT JOIN demand USING (sku, semana_inicio)
