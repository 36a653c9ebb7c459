SELECT f.file_path, if(f.landed_at < TIMESTAMP '2025-11-01', 1, 2)::BIGINT AS run_no,
    count(r.file_path) AS row_count, sum(venta_importe)::DECIMAL(28, 2) AS amount
FROM ${feed_files} f
LEFT JOIN ${csv_scan_tolerant} r ON r.file_path = f.file_path
WHERE feed = 'ventas' AND is_delivery
GROUP BY ALL
