SELECT sku, producto, unidad, count(*) AS stock_rows, min(fecha_cierre) AS first_date,
    max(fecha_cierre) AS last_date, count(*) OVER (PARTITION BY sku) AS descriptions
FROM stock_periodo
WHERE sku IS NOT NULL
GROUP BY sku, producto, unidad
QUALIFY descriptions > 1
