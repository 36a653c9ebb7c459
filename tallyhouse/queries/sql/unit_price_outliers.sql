SELECT fecha_cierre, sucursal, cliente, sku, venta_unidades, venta_importe, unit_price,
    quantile_disc(unit_price, 0.5) OVER same_week AS median_price
FROM ${priced_sales}
WHERE fecha_cierre IS NOT NULL
WINDOW same_week AS (PARTITION BY sku, date_trunc('week', fecha_cierre))
QUALIFY count(*) OVER same_week >= 5
    AND (unit_price > 5 * median_price::DECIMAL(28, 2)
        OR 5 * unit_price::DECIMAL(28, 2) < median_price)
