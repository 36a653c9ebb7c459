WITH RECURSIVE contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY cliente, fecha_cierre) AS basket, sku
    FROM ventas
    WHERE cliente IS NOT NULL AND fecha_cierre IS NOT NULL AND sku IS NOT NULL
        AND venta_unidades > 0
), common AS (
    SELECT *, max(basket) OVER () AS total, count(*) OVER (PARTITION BY sku) AS holders
    FROM contents
    QUALIFY holders * 100 >= total
), subsets AS (
    SELECT basket, total, [sku] AS skus, holders::DOUBLE AS expected FROM common
    UNION ALL
    SELECT s.basket, s.total, list_append(skus, sku), expected * holders / s.total
    FROM subsets s JOIN common c ON c.basket = s.basket AND sku > skus[-1]
    WHERE len(skus) < 4
)
SELECT skus, len(skus) AS set_size, count(*) AS baskets, count(*) / min(expected) AS lift
FROM subsets
WHERE len(skus) > 1
GROUP BY skus
HAVING count(*) >= 2 AND count(*) * 100 >= min(total)
