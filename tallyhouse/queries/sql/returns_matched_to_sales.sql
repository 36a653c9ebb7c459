-- Unit by unit, like brackets: a returned unit closes the last bought one of its depth.
WITH units AS (
    SELECT cliente, sku, fecha_cierre AS day, sign(venta_unidades) AS step,
        unnest(range(abs(venta_unidades)))
    FROM ventas WHERE cliente IS NOT NULL AND sku IS NOT NULL AND fecha_cierre IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY cliente, sku ORDER BY day, step DESC) AS n FROM units
), nested AS (
    SELECT *, sum(step) OVER (PARTITION BY cliente, sku ORDER BY n) - least(step, 0) AS depth
    FROM numbered
), closed AS (
    SELECT *, lag(day) OVER (PARTITION BY cliente, sku, depth ORDER BY n) AS sale_date FROM nested
)
SELECT cliente, sku, day AS return_date, sale_date, count(*) AS units, day - sale_date AS days_held
FROM closed WHERE step < 0
GROUP BY ALL
