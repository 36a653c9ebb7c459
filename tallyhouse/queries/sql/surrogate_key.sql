SELECT row_number() OVER (ORDER BY cliente NULLS FIRST, sucursal NULLS FIRST) AS row_id, cliente,
    sucursal
FROM maestro
