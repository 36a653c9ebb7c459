WITH spans AS (
    SELECT sucursal, sku, lag(fecha_cierre) OVER shelf AS opened, fecha_cierre AS closed,
        stock - lag(stock) OVER shelf AS change
    FROM ${stock_readings}
    WINDOW shelf AS (PARTITION BY sucursal, sku ORDER BY fecha_cierre)
    QUALIFY opened IS NOT NULL
), balanced AS (
    SELECT *, (
        SELECT coalesce(sum(venta_unidades), 0) FROM ventas v
        WHERE v.sucursal = spans.sucursal AND v.sku = spans.sku
            AND v.fecha_cierre > opened AND v.fecha_cierre <= closed
    ) AS sold
    FROM spans
)
SELECT sucursal, sku, count(*) AS intervals, sum(sold)::BIGINT AS units_sold,
    sum(greatest(change + sold, 0))::BIGINT AS units_received,
    sum(greatest(-change - sold, 0))::BIGINT AS units_lost
FROM balanced
GROUP BY ALL
