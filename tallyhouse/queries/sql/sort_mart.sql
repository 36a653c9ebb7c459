SELECT * FROM ${mart_logistics_key_grain}
ORDER BY fecha_cierre, distribuidor, producto NULLS FIRST
