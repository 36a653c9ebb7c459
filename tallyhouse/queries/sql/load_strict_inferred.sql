WITH landing_files AS MATERIALIZED (
    FROM main.landing_files ANTI JOIN ${landing_skipped_files} USING (file_path)
), cells AS (
    SELECT feed, column_no, record_no, if(record_no > 0, fields[column_no], NULL) AS text
    FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM ${feed_records})
)
SELECT 'raw.' || upper(feed[1]) || feed[2:] AS table_name, column_no, column_name,
    inferred_type AS stored_type,
    count(*) FILTER (record_no > 0) AS row_count,
    count(*) FILTER (record_no > 0 AND text IS NULL) AS null_count,
    CASE inferred_type
        WHEN 'bigint' THEN count(DISTINCT try_cast(text AS BIGINT))
        WHEN 'double' THEN count(DISTINCT try_cast(text AS DOUBLE))
        ELSE count(DISTINCT text)
    END AS distinct_count
FROM cells JOIN ${csv_scan_inferred} USING (feed, column_no)
GROUP BY feed, column_no, column_name, inferred_type
