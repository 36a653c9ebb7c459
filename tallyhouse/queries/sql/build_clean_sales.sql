WITH coded AS (
    SELECT ventas.*,
        if(sku IN (SELECT sku FROM stock_periodo), sku, suggested_sku) AS clean_sku,
        cliente IN (SELECT cliente FROM maestro) AS is_known,
        landed_at > min(landed_at) OVER (
            PARTITION BY fecha_cierre, sucursal, cliente, sku, condicion_venta, venta_unidades,
                venta_importe, sender
        ) AS is_resent
    FROM ventas LEFT JOIN (FROM ${product_code_aliases} WHERE candidates = 1) USING (sku)
), tested AS (
    SELECT * EXCLUDE (is_resent),
        CASE
            WHEN is_resent THEN 'resent'
            WHEN coalesce(landed_at::DATE - fecha_cierre, -1) NOT BETWEEN 0 AND 180 THEN 'bad_date'
            WHEN is_known IS NOT TRUE THEN 'unknown_customer'
            WHEN clean_sku IS NULL THEN 'unknown_sku'
            WHEN venta_unidades IS NULL OR venta_importe IS NULL THEN 'no_measure'
        END AS fault,
        CASE WHEN fault IS NULL AND venta_unidades > 0 AND venta_importe > 0 THEN
            ((venta_importe::DECIMAL(28, 2) * 200)::HUGEINT + venta_unidades) // (2 * venta_unidades)
        END AS cents
    FROM coded
)
SELECT * EXCLUDE (is_known, fault, cents),
    CASE
        WHEN count(cents) OVER same_week >= 5 AND (
            cents > 5 * quantile_disc(cents, 0.5) OVER same_week
            OR 5 * cents < quantile_disc(cents, 0.5) OVER same_week
        ) THEN 'price_outlier'
        ELSE coalesce(fault, 'clean')
    END AS outcome
FROM tested
WINDOW same_week AS (PARTITION BY clean_sku, date_trunc('week', fecha_cierre))
