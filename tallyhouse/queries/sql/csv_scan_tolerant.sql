SELECT fecha_cierre, sucursal, cliente, sku, condicion_venta, venta_unidades, venta_importe,
    file_path, try_cast(regexp_extract(file_path, '/distribuidor_(\d+)/', 1) AS BIGINT) AS sender,
    landed_at
FROM ${sales_records}
WHERE is_delivery AND record_no > 0
