SELECT cliente, distribuidor, provincia, ciudad, distribuidor AS filtro_distribuidor,
    provincia AS filtro_provincia
FROM maestro
