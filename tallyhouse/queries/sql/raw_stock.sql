SELECT * EXCLUDE (file_path) FROM ${delivered_stock}
