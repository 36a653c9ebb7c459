SELECT fecha_cierre, v.cliente, sku, venta_unidades, venta_importe, distribuidor, provincia, ciudad,
    deuda_vencida, m.landed_at AS master_landed_at
FROM (SELECT *, row_number() OVER () AS line FROM ventas) v
LEFT JOIN ${ranked_master} m ON m.cliente = v.cliente AND m.landed_at::DATE <= fecha_cierre
QUALIFY row_number() OVER (PARTITION BY line ORDER BY precedence) = 1
