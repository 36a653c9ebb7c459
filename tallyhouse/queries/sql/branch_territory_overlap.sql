WITH points AS (
    SELECT DISTINCT sucursal, distribuidor, coordenada_latitud AS lat, coordenada_longitud AS lon
    FROM maestro
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
), pairs AS (
    SELECT a.sucursal, a.distribuidor, b.sucursal AS other_sucursal,
        b.distribuidor AS other_distribuidor,
        min(2 * 6371 * asin(sqrt(least(1,
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        )))) AS distance_km
    FROM points a JOIN points b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
    WHERE a.sucursal <> b.sucursal AND a.distribuidor <> b.distribuidor
    GROUP BY ALL
)
SELECT sucursal, distribuidor, count(*) OVER (PARTITION BY sucursal, distribuidor) AS neighbours,
    other_sucursal, other_distribuidor, distance_km
FROM pairs
WHERE distance_km <= 1
QUALIFY row_number() OVER (
    PARTITION BY sucursal, distribuidor ORDER BY distance_km, other_sucursal, other_distribuidor
) = 1
