-- The CSV records of the feed files. Record 0 is the header, and cell holds a record's texts in
-- the order of the feed's columns.
WITH files AS (
    SELECT * EXCLUDE (file_text),
        len(regexp_extract_all(file_text, '"')) % 2 = 1 OR NOT regexp_full_match(
            regexp_replace(file_text, '^\x{FEFF}', '') || chr(10),
            '(?:(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?[,\n])*'
        ) AS open_quote,
        [
            regexp_replace(line, '\r$', '')
            FOR line IN regexp_extract_all(
                regexp_replace(file_text, '^\x{FEFF}', ''),
                '(?:"(?:[^"]|"")*"?)?[^,\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\n]*)*'
            )
            IF line NOT IN ('', chr(13))
        ] AS records
    FROM ${feed_files}
), split AS (
    SELECT * EXCLUDE (record), [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || record, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
    ] AS fields
    FROM (
        SELECT * EXCLUDE (records), unnest(records) AS record,
            generate_subscripts(records, 1) - 1 AS record_no
        FROM files
    )
), named AS (
    SELECT split.*, heads.fields AS header,
        [split.fields[list_position(heads.fields, name)] FOR name IN split.expected] AS cell
    FROM split JOIN split heads USING (feed, file_path)
    WHERE heads.record_no = 0
)
SELECT *, coalesce(list_bool_or([
    cell[i] IS NOT NULL AND NOT CASE
        WHEN expected[i] LIKE 'fecha%'
            THEN regexp_full_match(cell[i], '\d{4}-\d\d-\d\d')
                AND try_cast(cell[i] AS DATE) IS NOT NULL
        WHEN expected[i] LIKE 'coordenada%' THEN regexp_full_match(cell[i], '-?\d+(\.\d+)?')
        WHEN expected[i] IN ('deuda_vencida', 'venta_importe')
            THEN regexp_full_match(cell[i], '-?\d+(\.\d+)?')
                AND try_cast(cell[i] AS DECIMAL(18, 2)) IS NOT NULL
        WHEN expected[i] IN ('sucursal', 'cliente', 'distribuidor', 'venta_unidades', 'stock')
            THEN regexp_full_match(cell[i], '-?\d+') AND try_cast(cell[i] AS BIGINT) IS NOT NULL
        ELSE true
    END
    FOR i IN generate_series(1, len(expected))
]), false) AS unreadable
FROM named
