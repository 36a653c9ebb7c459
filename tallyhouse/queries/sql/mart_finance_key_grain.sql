SELECT ciudad, cliente_id, cuit, deuda_vencida, distribuidor, distribuidor AS filtro_distribuidor,
    provincia AS filtro_provincia, nombre_cliente, provincia, telefono
FROM (SELECT *, row_number() OVER (ORDER BY cliente) AS cliente_id FROM ${current_customers})
WHERE distribuidor IS NOT NULL
