SELECT file_path, fecha_cierre, sucursal, cliente, sku, condicion_venta, venta_unidades,
    venta_importe,
    nullif(array_to_string([name FOR name IN header IF NOT list_contains(expected, name)], ','), '')
        AS extra_columns
FROM ${sales_records}
WHERE list_has_all(header, expected) AND list_unique(header) = len(header) AND NOT open_quote
    AND record_no > 0 AND len(fields) <= len(header) AND NOT unreadable
