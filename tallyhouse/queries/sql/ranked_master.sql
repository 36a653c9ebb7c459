-- Master rows with their precedence: the lower it is, the more a row is to be believed.
SELECT *, row_number() OVER (
    ORDER BY landed_at DESC, sucursal NULLS FIRST, cliente NULLS FIRST, distribuidor NULLS FIRST,
        provincia NULLS FIRST, ciudad NULLS FIRST, tipo_negocio NULLS FIRST,
        coordenada_latitud NULLS FIRST, coordenada_longitud NULLS FIRST,
        nombre_cliente NULLS FIRST, razon_social NULLS FIRST, cuit NULLS FIRST,
        telefono NULLS FIRST, dia_visita NULLS FIRST, deuda_vencida NULLS FIRST,
        fecha_alta NULLS FIRST, fecha_baja NULLS FIRST
) AS precedence
FROM maestro
