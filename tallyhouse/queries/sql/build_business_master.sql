WITH sold AS (
    SELECT cliente, sum(venta_importe) AS amount FROM ventas
    WHERE fecha_cierre BETWEEN DATE '2025-08-24' AND DATE '2025-11-17'
    GROUP BY cliente
)
SELECT group_id, count(*) AS codes, count(*) - count(fecha_baja) AS open_codes,
    count(DISTINCT distribuidor) AS distributors,
    any_value(nombre_cliente ORDER BY landed_at DESC, cliente) AS nombre_cliente,
    any_value(razon_social ORDER BY landed_at DESC, cliente) AS razon_social,
    first(cuit ORDER BY landed_at DESC, cliente) FILTER (regexp_matches(cuit, '[1-9]')) AS cuit,
    first(telefono ORDER BY landed_at DESC, cliente) FILTER (regexp_matches(telefono, '[1-9]'))
        AS telefono,
    sum(greatest(deuda_vencida, 0))::DECIMAL(28, 2) AS overdue_debt,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS period_amount
FROM ${current_customers}
JOIN ${customer_identity_groups} USING (cliente)
LEFT JOIN sold USING (cliente)
GROUP BY group_id
