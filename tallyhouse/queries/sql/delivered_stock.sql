-- The rows of the stock deliveries, each with its file.
SELECT cell[1]::DATE AS fecha_cierre, cell[2]::BIGINT AS sucursal, cell[3]::BIGINT AS distribuidor,
    cell[4] AS sku, cell[5] AS producto, cell[6] AS unidad, cell[7]::BIGINT AS stock, file_path
FROM ${feed_records}
WHERE feed = 'stock' AND is_delivery AND record_no > 0
