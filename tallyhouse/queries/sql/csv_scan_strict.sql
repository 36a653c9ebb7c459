SELECT * FROM ${load_stock_strict}
