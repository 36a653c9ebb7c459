-- The sales of the reported weeks, each once, with the customer's current place.
SELECT v.cliente, v.venta_importe, v.venta_unidades, c.distribuidor, c.provincia, c.ciudad,
    p.producto, date_trunc('week', v.fecha_cierre)::DATE AS semana_inicio
FROM ventas v
JOIN ${current_customers} c USING (cliente)
JOIN (SELECT sku, min(producto) AS producto FROM stock_periodo GROUP BY sku) p USING (sku)
WHERE v.fecha_cierre BETWEEN DATE '2025-08-25' AND DATE '2025-11-16' AND c.distribuidor IS NOT NULL
