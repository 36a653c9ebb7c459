SELECT table_name, row_count, total::DECIMAL(28, 2) AS total
FROM (
    SELECT 'raw.Maestro', count(*), sum(deuda_vencida) FROM ${raw_master}
    UNION ALL SELECT 'raw.Ventas', count(*), sum(venta_importe) FROM ${raw_sales}
    UNION ALL SELECT 'raw.Stock', count(*), sum(stock)::DECIMAL(28, 2) FROM ${raw_stock}
) totals(table_name, row_count, total)
