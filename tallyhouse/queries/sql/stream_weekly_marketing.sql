SELECT semana_inicio, distribuidor, producto, count(*) AS sales_rows,
    sum(venta_importe)::DECIMAL(28, 2) AS monto_total,
    sum(venta_unidades)::BIGINT AS venta_unidades_total
FROM ${reported_sales}
GROUP BY ALL
