WITH totals AS (
    SELECT distribuidor, provincia, producto,
        coalesce(sum(venta_importe), 0)::DECIMAL(28, 2) AS amount,
        coalesce(sum(venta_unidades), 0)::BIGINT AS units
    FROM ${reported_sales}
    WHERE producto IS NOT NULL
    GROUP BY ALL
)
SELECT distribuidor, provincia,
    row_number() OVER (PARTITION BY distribuidor, provincia ORDER BY amount DESC, producto)
        AS rank_no,
    producto, amount, units
FROM totals
QUALIFY rank_no <= 5
