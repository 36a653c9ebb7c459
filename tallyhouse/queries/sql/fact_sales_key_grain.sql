WITH branches AS (
    SELECT sucursal, row_number() OVER (ORDER BY sucursal) AS sucursal_id
    FROM maestro WHERE sucursal IS NOT NULL GROUP BY sucursal
), customers AS (
    SELECT cliente, distribuidor, row_number() OVER (ORDER BY cliente) AS cliente_id
    FROM ${current_customers}
)
SELECT row_number() OVER (
    ORDER BY fecha_cierre NULLS FIRST, cliente NULLS FIRST, ventas.sku NULLS FIRST,
        sucursal_id NULLS FIRST, condicion_venta NULLS FIRST, venta_unidades NULLS FIRST,
        venta_importe NULLS FIRST
) AS venta_id,
    sucursal_id, cliente_id, fecha_cierre,
    if(ventas.sku IN (SELECT sku FROM stock_periodo), ventas.sku, NULL) AS sku,
    condicion_venta, venta_unidades, venta_importe, distribuidor
FROM ventas LEFT JOIN branches USING (sucursal) LEFT JOIN customers USING (cliente)
