SELECT row_number() OVER (
    ORDER BY fecha_cierre NULLS FIRST, ventas.cliente NULLS FIRST, ventas.sku NULLS FIRST,
        sucursal_id NULLS FIRST, cliente_id NULLS FIRST, condicion_venta NULLS FIRST,
        venta_unidades NULLS FIRST, venta_importe NULLS FIRST
) AS venta_id,
    sucursal_id, cliente_id, fecha_cierre, products.sku, condicion_venta, venta_unidades,
    venta_importe, customers.distribuidor
FROM ventas
LEFT JOIN ${dim_branch} branches USING (sucursal)
LEFT JOIN ${dim_customer} customers USING (cliente)
LEFT JOIN ${dim_product} products USING (sku)
