WITH cleaned AS (
    SELECT cliente,
        regexp_replace(lower(strip_accents(nombre_cliente)), '[^a-z0-9]', '', 'g') AS name,
        regexp_replace(lower(strip_accents(provincia)), '[^a-z0-9]', '', 'g') AS province,
        regexp_replace(lower(strip_accents(ciudad)), '[^a-z0-9]', '', 'g') AS city
    FROM maestro
    WHERE name <> '' AND province <> '' AND city <> ''
)
SELECT a.cliente AS cliente_a, b.cliente AS cliente_b, min(levenshtein(a.name, b.name)) AS distance
FROM cleaned a JOIN cleaned b USING (province, city)
WHERE a.cliente < b.cliente AND levenshtein(a.name, b.name) <= 1
GROUP BY ALL
