WITH judged AS (
    SELECT *, CASE
        WHEN header IS DISTINCT FROM expected THEN 'bad_header'
        WHEN open_quote THEN 'open_quote'
        WHEN len(fields) > 7 THEN 'long'
        WHEN unreadable THEN 'unreadable'
        ELSE 'loaded'
    END AS outcome
    FROM ${sales_records}
), shown AS (
    SELECT * FROM judged WHERE (record_no = 0) = (outcome IN ('bad_header', 'open_quote'))
)
SELECT file_path, record_no, outcome, fecha_cierre, sucursal, cliente, sku, condicion_venta,
    venta_unidades, venta_importe
FROM shown WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT file_path, record_no, outcome FROM shown WHERE outcome <> 'loaded'
