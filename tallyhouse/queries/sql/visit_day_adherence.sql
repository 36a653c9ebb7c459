WITH routes AS (
    SELECT cliente, distribuidor, list_position(
        ['lunes', 'martes', 'miercoles', 'jueves', 'viernes', 'sabado', 'domingo'],
        trim(lower(strip_accents(dia_visita)), ' ')
    )::BIGINT AS visit_day
    FROM ${current_customers}
)
SELECT distribuidor, visit_day, count(DISTINCT cliente) AS customers,
    count(fecha_cierre) AS purchase_days,
    count(*) FILTER (isodow(fecha_cierre) = visit_day) AS on_visit_day,
    on_visit_day / nullif(purchase_days, 0) AS adherence
FROM routes
LEFT JOIN (SELECT DISTINCT cliente, fecha_cierre FROM ventas WHERE venta_unidades > 0)
    USING (cliente)
WHERE visit_day > 0
GROUP BY distribuidor, visit_day
