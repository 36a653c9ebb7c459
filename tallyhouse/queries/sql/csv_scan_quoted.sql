SELECT cell[1]::BIGINT AS sucursal, cell[2]::BIGINT AS cliente, cell[3]::BIGINT AS distribuidor,
    cell[4] AS provincia, cell[5] AS ciudad, cell[6] AS tipo_negocio,
    cell[7]::DOUBLE AS coordenada_latitud, cell[8]::DOUBLE AS coordenada_longitud,
    cell[9] AS nombre_cliente, cell[10] AS razon_social, cell[11] AS cuit, cell[12] AS telefono,
    cell[13] AS dia_visita, cell[14]::DECIMAL(18, 2) AS deuda_vencida,
    cell[15]::DATE AS fecha_alta, cell[16]::DATE AS fecha_baja, file_path
FROM ${feed_records}
WHERE feed = 'maestro' AND is_delivery AND record_no > 0
