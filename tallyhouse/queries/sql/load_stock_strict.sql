SELECT * EXCLUDE (file_path) FROM ${delivered_stock}
WHERE regexp_full_match(file_path, 'data/distribuidor_[1-5]/stock/StockPeriodo_[^/]*\.csv')
