WITH files AS (
    SELECT *, starts_with(file_path, 'data/') AND regexp_matches(file_path, feeds) AS in_full_load
    FROM landing_files,
        (SELECT '(/maestro/Maestro_|/ventas/Venta_Clientes_|/stock/StockPeriodo_)' AS feeds)
)
SELECT file_path, in_full_load,
    CASE
        WHEN in_full_load THEN if(ends_with(file_path, '.csv'), 'other_folder', 'other_ending')
        WHEN NOT starts_with(file_path, 'data/') THEN 'outside_data'
        WHEN regexp_matches(regexp_replace(file_path, '[^ -~]', '?', 'g'), feeds, 'i')
            THEN 'wrong_case'
        WHEN regexp_matches(file_path, '/(Maestro_|Venta_Clientes_|StockPeriodo_)[^/]*$')
            THEN 'misplaced'
        ELSE 'not_a_feed'
    END AS reason,
    strlen(file_text) AS size_bytes
FROM files
WHERE NOT regexp_full_match(file_path, 'data/distribuidor_[1-5]' || feeds || '[^/]*\.csv')
