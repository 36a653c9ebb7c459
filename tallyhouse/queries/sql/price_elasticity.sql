WITH lines AS (
    SELECT *, quantile_disc(unit_price, 0.5) OVER (PARTITION BY sku) AS median_price
    FROM ${priced_sales}
    WHERE unit_price > 0
)
SELECT sku, count(*) AS sales_rows,
    regr_slope(ln(venta_unidades), ln(unit_price)) AS elasticity,
    regr_intercept(ln(venta_unidades), ln(unit_price)) AS intercept,
    pow(corr(ln(venta_unidades), ln(unit_price)), 2) AS r_squared
FROM lines
WHERE unit_price <= 5 * median_price::DECIMAL(28, 2)
    AND 5 * unit_price::DECIMAL(28, 2) >= median_price
GROUP BY sku
HAVING count(*) >= 30 AND count(DISTINCT unit_price) > 1 AND count(DISTINCT venta_unidades) > 1
