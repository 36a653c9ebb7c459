SELECT fecha_cierre, fecha_cierre - (isodow(fecha_cierre) - 1)::INTEGER AS semana_inicio FROM ventas
