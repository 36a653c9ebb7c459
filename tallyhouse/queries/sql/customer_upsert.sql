WITH seen AS (SELECT cliente, min(landed_at) AS first_landed_at FROM maestro GROUP BY cliente)
SELECT row_number() OVER (ORDER BY first_landed_at, cliente) AS cliente_id,
    latest.* EXCLUDE (sender, landed_at, precedence), first_landed_at, landed_at AS last_landed_at
FROM ${current_customers} latest JOIN seen USING (cliente)
