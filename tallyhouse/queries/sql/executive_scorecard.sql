SELECT distribuidor, coalesce(sum(monto_total), 0)::DECIMAL(28, 2) AS sales_amount,
    coalesce(sum(venta_unidades_total), 0)::BIGINT AS sales_units, count(cliente_id) AS customers,
    count(*) FILTER (deuda_vencida > 0) AS debtors,
    sum(greatest(deuda_vencida, 0))::DECIMAL(28, 2) AS overdue_debt,
    count(DISTINCT sku) AS skus_stocked, avg((stock <= 0)::INTEGER) AS stockout_share,
    if(sales_amount > 0, overdue_debt::DOUBLE / sales_amount::DOUBLE, NULL) AS debt_to_sales
FROM (
    SELECT * FROM ${mart_marketing_key_grain}
    UNION ALL BY NAME SELECT * FROM ${mart_finance_key_grain}
    UNION ALL BY NAME SELECT * FROM ${mart_logistics_key_grain}
)
GROUP BY distribuidor
