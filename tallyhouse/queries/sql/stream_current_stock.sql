SELECT sucursal, sku, fecha_cierre, stock, landed_at
FROM stock_periodo
WHERE sucursal IS NOT NULL AND sku IS NOT NULL AND stock IS NOT NULL
    AND fecha_cierre <= landed_at::DATE
QUALIFY row_number() OVER (
    PARTITION BY sucursal, sku ORDER BY fecha_cierre DESC, landed_at DESC, stock DESC
) = 1
