-- For deliveries that are all sound, the second run stops at the sales and changes no row.
WITH loaded AS (
    SELECT feed, count(*) FILTER (record_no > 0) AS row_count
    FROM ${feed_records} WHERE is_delivery GROUP BY feed
)
SELECT run_no, 'raw.' || upper(feed[1]) || feed[2:] AS table_name,
    CASE
        WHEN run_no = 1 OR feed = 'maestro' THEN 'loaded'
        WHEN feed = 'ventas' THEN 'no_files'
        ELSE 'not_reached'
    END AS status,
    row_count,
    sum(row_count - value_count)::BIGINT AS null_count,
    string_agg(column_name || ':' || inferred_type, ',' ORDER BY column_no) AS column_types
FROM loaded JOIN ${csv_scan_inferred} USING (feed), generate_series(1, 2) runs(run_no)
GROUP BY run_no, feed, row_count
