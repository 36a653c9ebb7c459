-- The candidates are counted exactly, so the result is exact too.
SELECT key_column, code, count(*) AS estimated_rows, (SELECT count(*) FROM ventas) AS total_rows
FROM (SELECT cliente::VARCHAR AS cliente, sucursal::VARCHAR AS sucursal, sku FROM ventas)
    UNPIVOT (code FOR key_column IN (cliente, sucursal, sku))
GROUP BY key_column, code
HAVING count(*) * 100 >= (SELECT count(*) FROM ventas)
