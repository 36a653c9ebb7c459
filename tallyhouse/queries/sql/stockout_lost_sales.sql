WITH openings AS (
    SELECT sucursal, sku, fecha, arg_max(stock, fecha_cierre) <= 0 AS is_empty
    FROM ${stock_readings}
    JOIN (SELECT DATE '2025-08-24' + n::INTEGER AS fecha FROM range(86) days(n))
        ON fecha_cierre < fecha
    GROUP BY ALL
), sold AS (
    SELECT sucursal, sku, fecha_cierre AS fecha, sum(venta_unidades) AS units
    FROM ventas WHERE venta_unidades > 0 GROUP BY ALL
)
SELECT sucursal, sku, count(*) FILTER (is_empty) AS days_empty,
    coalesce(sum(units) FILTER (is_empty), 0)::BIGINT AS units_while_empty,
    avg(coalesce(units, 0)) FILTER (NOT is_empty) AS daily_rate,
    if(daily_rate IS NULL, NULL, greatest(daily_rate * days_empty - units_while_empty, 0))
        AS lost_units
FROM openings LEFT JOIN sold USING (sucursal, sku, fecha)
GROUP BY sucursal, sku
HAVING days_empty > 0
