SELECT table_name, row_count, total::DECIMAL(28, 2) AS total
FROM (
    SELECT 'dm.finanzas', count(*), sum(deuda_vencida) FROM ${mart_finance}
    UNION ALL SELECT 'dm.logistica', count(*), sum(stock)::DECIMAL(28, 2) FROM ${mart_logistics}
    UNION ALL SELECT 'dm.marketing', count(*), sum(monto_total) FROM ${mart_marketing}
) totals(table_name, row_count, total)
