SELECT DISTINCT * EXCLUDE (sender, landed_at) FROM ventas
