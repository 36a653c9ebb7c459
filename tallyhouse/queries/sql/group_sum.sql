SELECT fecha_cierre, sku, condicion_venta, sum(venta_importe)::DECIMAL(28, 2) AS monto_total,
    sum(venta_unidades)::BIGINT AS venta_unidades_total
FROM ventas
GROUP BY ALL
