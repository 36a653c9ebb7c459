WITH revenues AS (
    SELECT sku, sum(venta_importe)::DECIMAL(28, 2) AS amount
    FROM ventas WHERE sku IS NOT NULL GROUP BY sku HAVING amount > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS rank_no, sum(amount) OVER best_first AS running,
        sum(amount) OVER () AS total
    FROM revenues
    WINDOW best_first AS (ORDER BY amount DESC, sku)
)
SELECT sku, amount, rank_no, running::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN (running - amount) * 100 < total * 80 THEN 'A'
        WHEN (running - amount) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
