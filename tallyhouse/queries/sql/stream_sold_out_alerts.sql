SELECT fecha_cierre, sucursal, sku, min(greatest(v.landed_at, s.landed_at)) AS alerted_at,
    min(stock) AS lowest_stock
FROM ventas v JOIN stock_periodo s USING (fecha_cierre, sucursal, sku)
WHERE venta_unidades > 0 AND stock <= 0
    AND v.landed_at BETWEEN s.landed_at - INTERVAL 72 HOURS AND s.landed_at + INTERVAL 72 HOURS
GROUP BY ALL
