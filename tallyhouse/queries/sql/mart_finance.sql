SELECT ciudad, cliente_id, cuit, deuda_vencida, distribuidor, distribuidor AS filtro_distribuidor,
    provincia AS filtro_provincia, nombre_cliente, provincia, telefono
FROM ${dim_customer}
WHERE distribuidor IS NOT NULL
