SELECT fecha_cierre, sucursal, sku, stock, landed_at
FROM stock_periodo
WHERE fecha_cierre IS NOT NULL AND sucursal IS NOT NULL AND sku IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY fecha_cierre, sucursal, sku ORDER BY landed_at DESC, stock DESC NULLS LAST
) = 1
