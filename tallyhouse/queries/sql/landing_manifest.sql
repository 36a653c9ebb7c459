SELECT feed, file_path, strlen(file_text) AS size_bytes,
    try_cast(regexp_extract(file_path, '/distribuidor_(\d+)/', 1) AS BIGINT) AS distribuidor,
    try_cast(regexp_extract(split(file_path, '/')[-1], '\d{4}-\d\d-\d\d') AS DATE) AS file_date
FROM ${feed_files}
WHERE is_delivery
