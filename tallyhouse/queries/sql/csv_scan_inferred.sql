WITH cells AS (
    SELECT feed, column_no, header[column_no] AS column_name,
        if(record_no > 0, fields[column_no], NULL) AS text
    FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM ${feed_records})
    WHERE is_delivery
)
SELECT feed, column_no, column_name,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, '-?\d+')) THEN 'bigint'
        WHEN count(text) FILTER (regexp_full_match(text, '-?\d+(\.\d+)?')) THEN 'double'
        WHEN count(try_cast(text AS DATE)) FILTER (regexp_full_match(text, '\d{4}-\d\d-\d\d'))
            THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    count(text) AS value_count
FROM cells
GROUP BY feed, column_no, column_name
