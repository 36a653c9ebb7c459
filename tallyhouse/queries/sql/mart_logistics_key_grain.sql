WITH branches AS (
    SELECT sucursal, ciudad, provincia FROM ${ranked_master}
    QUALIFY row_number() OVER (PARTITION BY sucursal ORDER BY precedence) = 1
), products AS (
    SELECT * FROM ${dim_product}
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY producto NULLS LAST, unidad NULLS LAST) = 1
)
SELECT branches.ciudad, distribuidor, fecha_cierre, filtro_distribuidor, filtro_provincia,
    products.producto, branches.provincia, sku, stock, products.unidad
FROM stock_periodo
JOIN ${dim_distributor} USING (distribuidor)
JOIN products USING (sku)
JOIN branches USING (sucursal)
WHERE fecha_cierre BETWEEN DATE '2025-08-24' AND DATE '2025-11-17'
