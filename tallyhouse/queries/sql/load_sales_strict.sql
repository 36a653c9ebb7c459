SELECT * EXCLUDE (file_path, sender, landed_at) FROM ${csv_scan_tolerant}
WHERE regexp_full_match(file_path, 'data/distribuidor_[1-5]/ventas/Venta_Clientes_[^/]*\.csv')
