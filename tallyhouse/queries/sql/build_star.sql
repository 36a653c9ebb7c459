SELECT table_name, row_count, total::DECIMAL(28, 2) AS total
FROM (
    SELECT 'dwh.dim_cliente', count(*), sum(deuda_vencida) FROM ${dim_customer}
    UNION ALL SELECT 'dwh.dim_sucursal', count(*), NULL FROM ${dim_branch}
    UNION ALL SELECT 'dwh.dim_producto', count(*), NULL FROM ${dim_product}
    UNION ALL SELECT 'dwh.dim_distribuidor', count(*), NULL FROM ${dim_distributor}
    UNION ALL SELECT 'dwh.dim_fecha', count(*), NULL FROM ${dim_date}
    UNION ALL SELECT 'dwh.fact_ventas', count(*), sum(venta_importe) FROM ${fact_sales}
    UNION ALL SELECT 'dwh.fact_stock', count(*), sum(stock)::DECIMAL(28, 2) FROM ${fact_stock}
) totals(table_name, row_count, total)
