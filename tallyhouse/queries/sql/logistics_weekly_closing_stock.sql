SELECT sku, semana_inicio, sum(stock)::BIGINT AS closing_stock, count(*) AS branches,
    count(*) FILTER (stock <= 0) AS branches_out
FROM (
    SELECT sku, sucursal, date_trunc('week', fecha_cierre)::DATE AS semana_inicio,
        arg_max(stock, fecha_cierre) AS stock
    FROM ${stock_readings}
    GROUP BY ALL
)
GROUP BY ALL
