SELECT fecha_cierre, weekofyear(fecha_cierre) AS semana FROM ventas
