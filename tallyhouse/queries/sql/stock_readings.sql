-- The level that counts for each date, branch and product.
SELECT fecha_cierre, sucursal, sku, stock
FROM stock_periodo
WHERE fecha_cierre IS NOT NULL AND sucursal IS NOT NULL AND sku IS NOT NULL AND stock IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY fecha_cierre, sucursal, sku ORDER BY landed_at DESC, stock DESC
) = 1
