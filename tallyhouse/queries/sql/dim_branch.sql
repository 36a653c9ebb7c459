SELECT row_number() OVER (
    ORDER BY sucursal NULLS FIRST, provincia NULLS FIRST, ciudad NULLS FIRST,
        tipo_negocio NULLS FIRST, distribuidor NULLS FIRST, coordenada_latitud NULLS FIRST,
        coordenada_longitud NULLS FIRST
) AS sucursal_id,
    sucursal, provincia, ciudad, tipo_negocio, distribuidor, coordenada_latitud, coordenada_longitud
FROM maestro
