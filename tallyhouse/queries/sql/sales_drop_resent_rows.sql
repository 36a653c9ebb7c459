SELECT * FROM ventas
QUALIFY landed_at = min(landed_at) OVER (
    PARTITION BY fecha_cierre, sucursal, cliente, sku, condicion_venta, venta_unidades,
        venta_importe, sender
)
