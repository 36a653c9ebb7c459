SELECT sucursal, sku, fecha, arg_max(stock, fecha_cierre) AS stock,
    fecha - max(fecha_cierre) AS age_days
FROM ${stock_readings}
JOIN (SELECT DATE '2025-08-24' + n::INTEGER AS fecha FROM range(86) days(n))
    ON fecha_cierre <= fecha
GROUP BY sucursal, sku, fecha
