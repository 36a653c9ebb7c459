SELECT row_number() OVER (
    ORDER BY cliente NULLS FIRST, nombre_cliente NULLS FIRST, razon_social NULLS FIRST,
        cuit NULLS FIRST, telefono NULLS FIRST, provincia NULLS FIRST, ciudad NULLS FIRST,
        dia_visita NULLS FIRST, fecha_alta NULLS FIRST, fecha_baja NULLS FIRST,
        deuda_vencida NULLS FIRST, distribuidor NULLS FIRST
) AS cliente_id,
    cliente, nombre_cliente, razon_social, cuit, telefono, provincia, ciudad, dia_visita,
    fecha_alta, fecha_baja, deuda_vencida, distribuidor
FROM maestro
