WITH weeks AS (
    SELECT unnest(
        generate_series(date_trunc('week', min(landed_at)), max(landed_at), INTERVAL 7 DAYS)
    )::DATE AS semana_inicio
    FROM maestro
), states AS (
    SELECT * FROM weeks JOIN ${ranked_master} ON landed_at < semana_inicio + 7
    WHERE cliente IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY semana_inicio, cliente ORDER BY precedence) = 1
)
SELECT semana_inicio, distribuidor, count(*) AS customers,
    count(*) FILTER (deuda_vencida > 0) AS debtors,
    sum(greatest(deuda_vencida, 0))::DECIMAL(28, 2) AS overdue_debt
FROM states
GROUP BY ALL
