SELECT table_name, row_count FROM ${refresh_raw}
