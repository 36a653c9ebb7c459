SELECT (3 - grouping(distribuidor) - grouping(provincia) - grouping(ciudad))::BIGINT AS level_no,
    distribuidor, provincia, ciudad, count(*) AS customers,
    count(*) FILTER (deuda_vencida > 0) AS debtors,
    sum(greatest(deuda_vencida, 0))::DECIMAL(28, 2) AS overdue_debt,
    quantile_disc(deuda_vencida, 0.5) FILTER (deuda_vencida > 0) AS median_debt
FROM ${current_customers}
WHERE distribuidor IS NOT NULL
GROUP BY ROLLUP (distribuidor, provincia, ciudad)
HAVING count(*) > 0
