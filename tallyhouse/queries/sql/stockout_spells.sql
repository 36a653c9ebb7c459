WITH numbered AS (
    SELECT *, count(*) FILTER (stock > 0) OVER shelf AS spell,
        lead(fecha_cierre) OVER shelf AS next_date
    FROM ${stock_readings}
    WINDOW shelf AS (PARTITION BY sucursal, sku ORDER BY fecha_cierre)
)
SELECT sucursal, sku, min(fecha_cierre) AS start_date, max(fecha_cierre) AS last_date,
    count(*) AS readings, arg_max_null(next_date, fecha_cierre) AS recovered_on,
    recovered_on - start_date AS days_out
FROM numbered
WHERE stock <= 0
GROUP BY sucursal, sku, spell
