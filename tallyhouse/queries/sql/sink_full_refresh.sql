SELECT * EXCLUDE (sender, landed_at) FROM ventas
