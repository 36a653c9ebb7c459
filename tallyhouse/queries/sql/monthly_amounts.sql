-- The sorted amounts that approx_amount_quantiles picks from.
SELECT sender, date_trunc('month', fecha_cierre)::DATE AS month_start,
    list(venta_importe ORDER BY venta_importe) AS amounts
FROM ventas
WHERE fecha_cierre IS NOT NULL AND venta_importe IS NOT NULL
GROUP BY ALL
