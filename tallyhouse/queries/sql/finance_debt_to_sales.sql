SELECT cliente, distribuidor, deuda_vencida, fecha_baja IS NOT NULL AS is_closed,
    coalesce(sum(venta_importe) FILTER (fecha_cierre >= DATE '2025-08-24'), 0)::DECIMAL(28, 2)
        AS period_amount,
    if(period_amount > 0, 86 * deuda_vencida::DOUBLE / period_amount::DOUBLE, NULL) AS debt_days,
    max(fecha_cierre) FILTER (venta_importe > 0) AS last_purchase
FROM ${current_customers}
LEFT JOIN (SELECT * FROM ventas WHERE fecha_cierre <= DATE '2025-11-17') USING (cliente)
WHERE deuda_vencida > 0
GROUP BY cliente, distribuidor, deuda_vencida, fecha_baja
