WITH files AS (
    SELECT file_path, arg_min(feed, feed_no) AS feed FROM ${feed_files} GROUP BY file_path
), counted AS (
    SELECT file_path, feed,
        CASE
            WHEN header IS DISTINCT FROM expected THEN 'bad_header'
            WHEN open_quote THEN 'open_quote'
        END AS fault,
        count(*) - 1 AS records,
        count(*) FILTER (len(fields) < len(header)) AS shorts,
        count(*) FILTER (len(fields) > len(header)) AS longs,
        count(*) FILTER (record_no > 0 AND len(fields) <= len(header) AND unreadable) AS unreadables
    FROM ${feed_records}
    GROUP BY ALL
)
SELECT file_path, feed,
    CASE
        WHEN records IS NULL THEN 'empty'
        WHEN fault IS NOT NULL THEN fault
        WHEN longs + unreadables > 0 THEN 'bad_records'
        WHEN shorts > 0 THEN 'short_records'
        ELSE 'ok'
    END AS status,
    if(fault IS NULL, records, NULL) AS record_count,
    if(fault IS NULL, shorts, NULL) AS short_count,
    if(fault IS NULL, longs, NULL) AS long_count,
    if(fault IS NULL, unreadables, NULL) AS unreadable_count
FROM files LEFT JOIN counted USING (file_path, feed)
