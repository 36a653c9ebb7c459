SELECT distribuidor, row_number() OVER largest_first AS rank_no, cliente, nombre_cliente, cuit,
    telefono, deuda_vencida,
    (sum(deuda_vencida) OVER largest_first)::DOUBLE
        / (sum(deuda_vencida) OVER (PARTITION BY distribuidor))::DOUBLE AS cumulative_share
FROM ${current_customers}
WHERE distribuidor IS NOT NULL AND deuda_vencida > 0
WINDOW largest_first AS (PARTITION BY distribuidor ORDER BY deuda_vencida DESC, cliente)
QUALIFY rank_no <= 20
