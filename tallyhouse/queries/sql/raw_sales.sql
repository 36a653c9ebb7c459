SELECT * EXCLUDE (file_path, sender, landed_at) FROM ${csv_scan_tolerant}
