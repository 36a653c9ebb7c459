SELECT file_path,
    first_value(file_path) OVER (PARTITION BY file_text ORDER BY landed_at, file_path)
        AS original_path,
    count(*) OVER (PARTITION BY file_text) AS group_size, strlen(file_text) AS size_bytes
FROM landing_files
WHERE file_text <> '' AND file_path IN (SELECT file_path FROM ${feed_files} WHERE is_delivery)
QUALIFY file_path <> original_path
