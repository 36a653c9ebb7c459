SELECT row_number() OVER (
    ORDER BY fecha_cierre NULLS FIRST, cliente NULLS FIRST, sku NULLS FIRST,
        venta_importe NULLS FIRST
) AS venta_id, fecha_cierre, cliente, sku, venta_importe
FROM ventas
