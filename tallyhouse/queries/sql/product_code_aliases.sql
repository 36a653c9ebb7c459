WITH unknown AS (
    SELECT sku, count(*) AS sales_rows, sum(venta_importe)::DECIMAL(28, 2) AS amount
    FROM ventas ANTI JOIN stock_periodo USING (sku)
    GROUP BY sku
)
SELECT unknown.*, min(stocked.sku) AS suggested_sku, count(*) AS candidates
FROM unknown
JOIN (SELECT DISTINCT sku FROM stock_periodo) stocked
    ON trim(upper(strip_accents(stocked.sku)), ' ')
        = nullif(trim(upper(strip_accents(unknown.sku)), ' '), '')
GROUP BY ALL
