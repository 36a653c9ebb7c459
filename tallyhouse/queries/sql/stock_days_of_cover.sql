WITH levels AS (
    SELECT sucursal, sku, max(fecha_cierre) AS stock_date, arg_max(stock, fecha_cierre) AS stock
    FROM ${stock_readings}
    WHERE fecha_cierre <= DATE '2025-11-17'
    GROUP BY ALL
), rates AS (
    SELECT sucursal, sku, sum(venta_unidades) AS units
    FROM ventas
    WHERE fecha_cierre BETWEEN DATE '2025-10-21' AND DATE '2025-11-17'
    GROUP BY ALL
)
SELECT levels.*, coalesce(units, 0)::BIGINT AS units_sold,
    if(units_sold > 0, 28 * greatest(stock, 0) / units_sold, NULL) AS cover_days,
    CASE
        WHEN stock <= 0 THEN 'out'
        WHEN units_sold <= 0 THEN 'idle'
        WHEN cover_days < 7 THEN 'low'
        ELSE 'ok'
    END AS status
FROM levels LEFT JOIN rates USING (sucursal, sku)
