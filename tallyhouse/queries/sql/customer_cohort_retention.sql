WITH purchases AS (
    SELECT cliente, date_trunc('week', fecha_cierre)::DATE AS monday
    FROM ventas
    WHERE cliente IS NOT NULL AND fecha_cierre IS NOT NULL AND venta_unidades > 0
), members AS (
    SELECT cliente, min(monday) AS cohort_week,
        count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM purchases GROUP BY cliente
)
SELECT cohort_week, (monday - cohort_week) // 7 AS weeks_since,
    count(DISTINCT cliente) AS active_customers, cohort_size,
    count(DISTINCT cliente) / cohort_size AS retention
FROM purchases JOIN members USING (cliente)
GROUP BY cohort_week, monday, cohort_size
