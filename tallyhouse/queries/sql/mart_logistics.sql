SELECT maestro.ciudad, distribuidor, fecha_cierre, filtro_distribuidor, filtro_provincia,
    products.producto, maestro.provincia, sku, stock, products.unidad
FROM stock_periodo
JOIN ${dim_distributor} USING (distribuidor)
JOIN ${dim_product} products USING (sku)
JOIN (SELECT sucursal, ciudad, provincia FROM maestro) maestro USING (sucursal)
WHERE fecha_cierre BETWEEN DATE '2025-08-24' AND DATE '2025-11-17'
