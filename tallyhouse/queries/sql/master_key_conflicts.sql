SELECT 'sucursal' AS key_column, sucursal AS code, count(*) AS master_rows,
    count(DISTINCT (
        provincia, ciudad, tipo_negocio, distribuidor, coordenada_latitud, coordenada_longitud
    )) AS variants,
    count(DISTINCT distribuidor) AS distributors,
    (SELECT count(*) FROM ventas WHERE ventas.sucursal = maestro.sucursal) AS sales_rows
FROM maestro WHERE sucursal IS NOT NULL GROUP BY sucursal HAVING count(*) > 1
UNION ALL
SELECT 'cliente', cliente, count(*),
    count(DISTINCT (
        nombre_cliente, razon_social, cuit, telefono, provincia, ciudad, dia_visita, fecha_alta,
        fecha_baja, deuda_vencida, distribuidor
    )),
    count(DISTINCT distribuidor),
    (SELECT count(*) FROM ventas WHERE ventas.cliente = maestro.cliente)
FROM maestro WHERE cliente IS NOT NULL GROUP BY cliente HAVING count(*) > 1
