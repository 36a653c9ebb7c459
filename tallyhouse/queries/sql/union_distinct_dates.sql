SELECT fecha_cierre FROM ventas UNION SELECT fecha_cierre FROM stock_periodo
