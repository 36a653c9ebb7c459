WITH cells AS (
    SELECT 'maestro' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (sender, landed_at))::VARCHAR FROM maestro)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ventas', *
    FROM (SELECT COLUMNS(* EXCLUDE (sender, landed_at))::VARCHAR FROM ventas)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stock_periodo', *
    FROM (SELECT COLUMNS(* EXCLUDE (sender, landed_at))::VARCHAR FROM stock_periodo)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
    sum(if(text IS NULL, n, 0))::BIGINT AS null_count, count(text) AS distinct_count,
    max(if(text IS NULL, 0, n)) AS top_count
FROM (SELECT table_name, column_name, text, count(*) AS n FROM cells GROUP BY ALL)
GROUP BY ALL
