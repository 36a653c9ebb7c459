WITH limits AS (
    SELECT cliente, 'before_signup' AS issue, min(fecha_alta) AS limit_date
    FROM maestro GROUP BY cliente
    UNION ALL SELECT cliente, 'after_closure', max(fecha_baja) FROM maestro GROUP BY cliente
)
SELECT cliente, issue, limit_date, count(*) AS sales_rows,
    sum(venta_importe)::DECIMAL(28, 2) AS amount, min(fecha_cierre) AS first_date,
    max(fecha_cierre) AS last_date
FROM ventas JOIN limits USING (cliente)
WHERE if(issue = 'before_signup', fecha_cierre < limit_date, fecha_cierre > limit_date)
GROUP BY ALL
