-- What product_recommendations learns from, and what it is judged by.
SELECT cliente, sku,
    count(DISTINCT fecha_cierre) FILTER (fecha_cierre <= DATE '2025-11-17') AS days_so_far,
    max(fecha_cierre) > DATE '2025-11-17' AS bought_later
FROM ventas
WHERE venta_unidades > 0 AND cliente IS NOT NULL AND sku IS NOT NULL
GROUP BY ALL
