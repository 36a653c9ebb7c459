WITH files AS (
    SELECT regexp_extract(file_path, '\d+')::BIGINT AS distribuidor, feed,
        landed_at::DATE AS landed, strlen(file_text) AS size
    FROM ${feed_files}
    WHERE regexp_matches(file_path, '^data/distribuidor_\d+/')
), days AS (
    SELECT unnest(generate_series(min(landed), max(landed), INTERVAL 1 DAY))::DATE AS landing_date
    FROM files
), grid AS (
    SELECT *
    FROM (SELECT DISTINCT distribuidor FROM files),
        (SELECT unnest(['maestro', 'ventas', 'stock']) AS feed), days
)
SELECT g.distribuidor, g.feed, landing_date,
    count(*) FILTER (landed = landing_date) AS file_count,
    coalesce(sum(size) FILTER (landed = landing_date), 0)::BIGINT AS size_bytes,
    landing_date - max(landed) AS days_silent
FROM grid g
LEFT JOIN files f ON f.distribuidor = g.distribuidor AND f.feed = g.feed AND landed <= landing_date
GROUP BY g.distribuidor, g.feed, landing_date
