WITH branches AS (
    SELECT sucursal, arg_min_null(distribuidor, precedence) AS distribuidor
    FROM ${ranked_master} GROUP BY sucursal
), shelves AS (
    SELECT distribuidor, sku, sucursal,
        greatest(stock, 0) - ceil(greatest(units_sold, 0) / 2)::BIGINT AS surplus
    FROM ${stock_days_of_cover} JOIN branches USING (sucursal)
), queued AS (
    SELECT *, sum(abs(surplus)) OVER (
        PARTITION BY distribuidor, sku, sign(surplus) ORDER BY abs(surplus) DESC, sucursal
    )::BIGINT AS last_unit
    FROM shelves
)
SELECT distribuidor, sku, giver.sucursal AS from_sucursal, receiver.sucursal AS to_sucursal,
    least(giver.last_unit, receiver.last_unit)
        - greatest(giver.last_unit - giver.surplus, receiver.last_unit + receiver.surplus) AS units
FROM queued giver JOIN queued receiver USING (distribuidor, sku)
WHERE giver.surplus > 0 AND receiver.surplus < 0 AND units > 0
