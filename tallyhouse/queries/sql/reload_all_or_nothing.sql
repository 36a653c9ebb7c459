WITH attempts AS (
    SELECT attempt, count(f.file_path) > 0 AND count(DISTINCT header) <= 1 AND NOT coalesce(bool_or(
            NOT list_has_all(header, r.expected) OR open_quote OR len(fields) > len(header)
                OR (record_no > 0 AND unreadable)
        ), false) AS loaded,
        count(*) FILTER (record_no > 0) AS row_count,
        sum(venta_importe)::DECIMAL(28, 2) AS total_importe
    FROM range(1, 4) runs(attempt)
    LEFT JOIN ${feed_files} f ON f.feed = 'ventas' AND (f.is_delivery OR attempt = 2)
    LEFT JOIN ${sales_records} r ON r.file_path = f.file_path
    GROUP BY attempt
)
SELECT a.attempt, if(a.loaded, 'loaded', 'failed') AS status, kept.row_count, kept.total_importe
FROM attempts a
ASOF LEFT JOIN (SELECT * FROM attempts WHERE loaded) kept ON a.attempt >= kept.attempt
