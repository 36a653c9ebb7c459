WITH mix AS (
    SELECT sender, date_trunc('week', fecha_cierre)::DATE AS semana_inicio,
        nullif(trim(upper(strip_accents(condicion_venta)), ' '), '') AS terms,
        count(*) AS sales_rows, coalesce(sum(venta_importe), 0)::DECIMAL(28, 2) AS amount
    FROM ventas
    WHERE fecha_cierre IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    if(sum(amount) OVER same_week > 0, amount::DOUBLE / (sum(amount) OVER same_week)::DOUBLE, NULL)
        AS amount_share
FROM mix
WINDOW same_week AS (PARTITION BY sender, semana_inicio)
