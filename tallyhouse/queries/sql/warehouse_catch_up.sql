-- For each month, the rows landed by its end take the place of the stored feeds.
WITH landed_master AS MATERIALIZED (
    FROM ${csv_scan_quoted} JOIN (SELECT file_path, landed_at FROM landing_files) USING (file_path)
), landed_stock AS MATERIALIZED (
    FROM ${delivered_stock} JOIN (SELECT file_path, landed_at FROM landing_files) USING (file_path)
), landed_sales AS MATERIALIZED ${csv_scan_tolerant}, runs AS (
    SELECT DISTINCT date_trunc('month', landed_at)::DATE AS run_month
    FROM ${feed_files} WHERE is_delivery
)
SELECT run_month, table_name, row_count, total::DECIMAL(28, 2) AS total
FROM runs, LATERAL (
    WITH maestro AS (FROM landed_master WHERE date_trunc('month', landed_at) <= run_month),
        ventas AS (FROM landed_sales WHERE date_trunc('month', landed_at) <= run_month),
        stock_periodo AS (FROM landed_stock WHERE date_trunc('month', landed_at) <= run_month)
    SELECT 'dm.finanzas', count(*), sum(deuda_vencida) FROM ${mart_finance_key_grain}
    UNION ALL SELECT 'dm.logistica', count(*), sum(stock) FROM ${mart_logistics_key_grain}
    UNION ALL SELECT 'dm.marketing', count(*), sum(monto_total) FROM ${mart_marketing_key_grain}
) marts(table_name, row_count, total)
