SELECT ventas.* EXCLUDE (sender, landed_at), producto, unidad
FROM ventas LEFT JOIN ${dim_product} USING (sku)
