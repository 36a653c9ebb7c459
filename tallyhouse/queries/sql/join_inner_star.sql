SELECT fecha_cierre, cliente, sku, venta_importe, distribuidor, maestro.ciudad, filtro_distribuidor,
    filtro_provincia, producto, unidad, semana, semana_inicio
FROM ventas
JOIN maestro USING (cliente)
JOIN ${dim_distributor} USING (distribuidor)
JOIN ${dim_product} USING (sku)
JOIN ${dim_date} USING (fecha_cierre)
