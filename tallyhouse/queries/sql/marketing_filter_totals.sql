SELECT distribuidor, provincia, semana_inicio, grouping(distribuidor) = 1 AS all_distributors,
    grouping(provincia) = 1 AS all_provinces, grouping(semana_inicio) = 1 AS all_weeks,
    sum(venta_importe)::DECIMAL(28, 2) AS amount, sum(venta_unidades)::BIGINT AS units,
    count(DISTINCT cliente) AS buyers
FROM ${reported_sales}
GROUP BY CUBE (distribuidor, provincia, semana_inicio)
HAVING count(*) > 0
