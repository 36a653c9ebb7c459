WITH delays AS (
    SELECT 'ventas' AS table_name, sender, landed_at::DATE - fecha_cierre AS delay FROM ventas
    UNION ALL SELECT 'stock_periodo', sender, landed_at::DATE - fecha_cierre FROM stock_periodo
)
SELECT table_name, sender, count(*) AS row_count, count(*) - count(delay) AS undated_rows,
    count(*) FILTER (delay < 0) AS early_rows, count(*) FILTER (delay > 1) AS late_rows,
    list(delay ORDER BY delay NULLS LAST)[(50 * count(delay) + 99) // 100] AS p50_delay,
    list(delay ORDER BY delay NULLS LAST)[(95 * count(delay) + 99) // 100] AS p95_delay,
    list(delay ORDER BY delay NULLS LAST)[(99 * count(delay) + 99) // 100] AS p99_delay,
    max(delay) AS max_delay
FROM delays
GROUP BY table_name, sender
