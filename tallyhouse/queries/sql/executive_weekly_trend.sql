WITH weekly AS (
    SELECT distribuidor, DATE '2025-08-25' + 7 * n::INTEGER AS monday,
        coalesce(sum(venta_importe) FILTER (semana_inicio = DATE '2025-08-25' + 7 * n::INTEGER), 0)
            ::DECIMAL(28, 2) AS amount
    FROM ${reported_sales}, range(12) weeks(n)
    GROUP BY distribuidor, n
), compared AS (
    SELECT *, lag(amount) OVER so_far AS previous, sum(amount) OVER so_far AS running,
        sum(amount) OVER (PARTITION BY monday) AS total
    FROM weekly
    WINDOW so_far AS (PARTITION BY distribuidor ORDER BY monday)
)
SELECT distribuidor, monday AS semana_inicio, amount, running::DECIMAL(28, 2) AS running_amount,
    if(previous > 0, (amount - previous)::DOUBLE / previous::DOUBLE, NULL) AS growth,
    if(total > 0, amount::DOUBLE / total::DOUBLE, NULL) AS week_share
FROM compared
