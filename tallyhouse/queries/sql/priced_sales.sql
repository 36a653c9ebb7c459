-- Sales that are neither returns nor free, with the price rounded half up in whole cents.
SELECT *, (
    ((venta_importe::DECIMAL(28, 2) * 200)::HUGEINT + venta_unidades)
        // (2 * venta_unidades::HUGEINT) * 0.01
)::DECIMAL(18, 2) AS unit_price
FROM ventas
WHERE sku IS NOT NULL AND venta_unidades > 0 AND venta_importe > 0
