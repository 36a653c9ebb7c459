SELECT * EXCLUDE (file_path) FROM ${csv_scan_quoted}
WHERE regexp_full_match(file_path, 'data/distribuidor_[1-5]/maestro/Maestro_[^/]*\.csv')
