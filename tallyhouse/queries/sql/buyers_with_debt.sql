-- overdue_debt_risk without its folds and risk.
SELECT cliente, deuda_vencida > 0 AS has_debt
FROM ${current_customers} SEMI JOIN ventas USING (cliente)
WHERE deuda_vencida IS NOT NULL
