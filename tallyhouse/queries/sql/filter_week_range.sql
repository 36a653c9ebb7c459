SELECT * FROM ventas WHERE fecha_cierre BETWEEN DATE '2025-08-25' AND DATE '2025-11-16'
