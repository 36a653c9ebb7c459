WITH states AS (
    SELECT cliente, distribuidor, deuda_vencida AS debt, landed_at::DATE AS landed
    FROM ${ranked_master}
    WHERE cliente IS NOT NULL AND landed_at < TIMESTAMP '2025-11-18'
    QUALIFY row_number() OVER (PARTITION BY cliente, landed ORDER BY precedence) = 1
)
SELECT cliente, arg_max_null(distribuidor, landed) AS distribuidor,
    arg_max(debt, landed) AS deuda_vencida, arg_min(debt, landed) AS first_debt,
    min(landed) AS owing_since, DATE '2025-11-17' - owing_since AS days_owing
FROM states
WHERE NOT EXISTS (
    SELECT 1 FROM states clear
    WHERE clear.cliente = states.cliente AND clear.landed >= states.landed
        AND coalesce(clear.debt, 0) <= 0
)
GROUP BY cliente
