SELECT *, distribuidor AS filtro_distribuidor, provincia AS filtro_provincia
FROM (
    SELECT distribuidor, arg_min(provincia, sucursal_id) AS provincia,
        arg_min(ciudad, sucursal_id) AS ciudad
    FROM ${dim_branch}
    GROUP BY distribuidor
)
