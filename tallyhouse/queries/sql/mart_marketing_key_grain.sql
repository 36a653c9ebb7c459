SELECT sales.ciudad, distribuidor, filtro_distribuidor, filtro_provincia,
    sum(venta_importe)::DECIMAL(28, 2) AS monto_total, producto, sales.provincia,
    weekofyear(semana_inicio) AS semana, semana_inicio,
    sum(venta_unidades)::BIGINT AS venta_unidades_total
FROM ${reported_sales} sales JOIN ${dim_distributor} USING (distribuidor)
GROUP BY ALL
