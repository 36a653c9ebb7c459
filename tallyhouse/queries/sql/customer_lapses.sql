-- customer_lapse_risk without its risk.
SELECT cliente, NOT bool_or(fecha_cierre BETWEEN DATE '2025-11-18' AND DATE '2025-12-15') AS lapsed
FROM ventas
WHERE cliente IS NOT NULL AND venta_unidades > 0
GROUP BY cliente
HAVING bool_or(fecha_cierre BETWEEN DATE '2025-09-23' AND DATE '2025-11-17')
