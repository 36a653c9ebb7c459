SELECT fecha_cierre, weekofyear(fecha_cierre) AS semana,
    fecha_cierre - (isodow(fecha_cierre) - 1)::INTEGER AS semana_inicio
FROM ${union_distinct_dates}
