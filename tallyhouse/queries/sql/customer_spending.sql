-- Recency, frequency and spend of each paying customer at the end of the period.
SELECT cliente, DATE '2025-11-17' - max(fecha_cierre) AS recency_days,
    count(DISTINCT fecha_cierre) AS purchase_days, sum(venta_importe)::DECIMAL(28, 2) AS amount
FROM ventas
WHERE cliente IS NOT NULL AND venta_importe > 0 AND fecha_cierre <= DATE '2025-11-17'
GROUP BY cliente
