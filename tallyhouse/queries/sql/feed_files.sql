-- Landed files once per feed that their path names, with that feed's header and column types.
SELECT f.*, feeds.* EXCLUDE (pattern), starts_with(file_path, 'data/') AS is_delivery
FROM landing_files f
JOIN (VALUES
    (1, 'maestro', '/maestro/Maestro_',
        ['sucursal', 'cliente', 'distribuidor', 'provincia', 'ciudad', 'tipo_negocio',
         'coordenada_latitud', 'coordenada_longitud', 'nombre_cliente', 'razon_social', 'cuit',
         'telefono', 'dia_visita', 'deuda_vencida', 'fecha_alta', 'fecha_baja']),
    (2, 'ventas', '/ventas/Venta_Clientes_',
        ['fecha_cierre', 'sucursal', 'cliente', 'sku', 'condicion_venta', 'venta_unidades',
         'venta_importe']),
    (3, 'stock', '/stock/StockPeriodo_',
        ['fecha_cierre', 'sucursal', 'distribuidor', 'sku', 'producto', 'unidad', 'stock'])
) feeds(feed_no, feed, pattern, expected) ON contains(file_path, pattern)
