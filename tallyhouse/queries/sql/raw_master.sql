SELECT * EXCLUDE (file_path) FROM ${csv_scan_quoted}
