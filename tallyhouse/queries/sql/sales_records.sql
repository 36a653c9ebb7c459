-- Every record of the sales uploads, typed as far as it can be.
SELECT try_cast(cell[1] AS DATE) AS fecha_cierre, try_cast(cell[2] AS BIGINT) AS sucursal,
    try_cast(cell[3] AS BIGINT) AS cliente, cell[4] AS sku, cell[5] AS condicion_venta,
    try_cast(cell[6] AS BIGINT) AS venta_unidades,
    try_cast(cell[7] AS DECIMAL(18, 2)) AS venta_importe, *
FROM ${feed_records}
WHERE feed = 'ventas'
