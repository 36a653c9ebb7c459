SELECT sucursal, arg_min(ciudad, place) AS ciudad, arg_min(tipo_negocio, place) AS tipo_negocio
FROM (
    SELECT *, row_number() OVER (
        ORDER BY cliente NULLS FIRST, ciudad NULLS FIRST, tipo_negocio NULLS FIRST
    ) AS place
    FROM maestro
)
GROUP BY sucursal
