SELECT * FROM stock_periodo WHERE fecha_cierre BETWEEN DATE '2025-08-24' AND DATE '2025-11-17'
