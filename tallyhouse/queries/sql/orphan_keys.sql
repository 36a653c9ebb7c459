SELECT source_column, code, count(*) AS row_count, min(fecha_cierre) AS first_date,
    max(fecha_cierre) AS last_date
FROM (
    SELECT 'ventas.sucursal', sucursal::VARCHAR, fecha_cierre
    FROM ventas ANTI JOIN maestro USING (sucursal)
    UNION ALL SELECT 'ventas.cliente', cliente::VARCHAR, fecha_cierre
    FROM ventas ANTI JOIN maestro USING (cliente)
    UNION ALL SELECT 'ventas.sku', sku, fecha_cierre
    FROM ventas ANTI JOIN stock_periodo USING (sku)
    UNION ALL SELECT 'stock_periodo.sucursal', sucursal::VARCHAR, fecha_cierre
    FROM stock_periodo ANTI JOIN maestro USING (sucursal)
    UNION ALL SELECT 'stock_periodo.distribuidor', distribuidor::VARCHAR, fecha_cierre
    FROM stock_periodo ANTI JOIN maestro USING (distribuidor)
) orphans(source_column, code, fecha_cierre)
GROUP BY ALL
