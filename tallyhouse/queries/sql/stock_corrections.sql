SELECT fecha_cierre, sucursal, sku, first(stock ORDER BY landed_at, stock DESC) AS first_stock,
    first(stock ORDER BY landed_at DESC, stock DESC) AS final_stock,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM stock_periodo
WHERE fecha_cierre IS NOT NULL AND sucursal IS NOT NULL AND sku IS NOT NULL AND stock IS NOT NULL
GROUP BY ALL
HAVING first_stock <> final_stock
