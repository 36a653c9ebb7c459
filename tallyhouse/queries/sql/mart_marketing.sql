-- Makes every copy of a sale that the library only counts.
WITH totals AS (
    SELECT ciudad, provincia, facts.distribuidor, producto,
        date_trunc('week', fecha_cierre)::DATE AS semana_inicio,
        sum(venta_importe)::DECIMAL(28, 2) AS monto_total,
        sum(venta_unidades)::BIGINT AS venta_unidades_total
    FROM ${fact_sales} facts
    JOIN ${dim_customer} USING (cliente_id)
    JOIN ${dim_product} USING (sku)
    WHERE fecha_cierre BETWEEN DATE '2025-08-25' AND DATE '2025-11-16'
    GROUP BY ALL
)
SELECT totals.ciudad, distribuidor, filtro_distribuidor, filtro_provincia, monto_total, producto,
    totals.provincia, weekofyear(semana_inicio) AS semana, semana_inicio, venta_unidades_total
FROM totals JOIN ${dim_distributor} USING (distribuidor)
