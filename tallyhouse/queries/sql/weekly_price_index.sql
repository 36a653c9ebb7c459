WITH prices AS (
    SELECT sender, sku, date_trunc('week', fecha_cierre)::DATE AS semana_inicio,
        quantile_disc(unit_price, 0.5)::DECIMAL(28, 2) AS price, sum(venta_importe) AS amount,
        sum(sum(venta_unidades)) OVER (PARTITION BY sender, sku)::DOUBLE AS weight
    FROM ${priced_sales}
    WHERE fecha_cierre BETWEEN DATE '2025-08-25' AND DATE '2025-11-16'
    GROUP BY sender, sku, semana_inicio
), links AS (
    SELECT sender, this.semana_inicio, count(*) AS matched,
        sum(this.weight * this.price) / sum(this.weight * before.price) AS link
    FROM prices this JOIN prices before USING (sender, sku)
    WHERE before.semana_inicio = this.semana_inicio - 7
        AND this.price < 2 * before.price AND before.price < 2 * this.price
    GROUP BY ALL
), weeks AS (
    SELECT sender, DATE '2025-08-25' + 7 * n::INTEGER AS monday,
        coalesce(sum(amount) FILTER (semana_inicio = DATE '2025-08-25' + 7 * n::INTEGER), 0) AS sold
    FROM prices, range(12) weeks(n)
    GROUP BY sender, n
)
SELECT weeks.sender, monday AS semana_inicio, coalesce(matched, 0) AS matched_skus,
    100 * product(coalesce(link, 1)) OVER (PARTITION BY weeks.sender ORDER BY monday) AS price_index,
    sold::DECIMAL(28, 2) AS amount, 100 * sold / price_index AS real_amount
FROM weeks LEFT JOIN links ON links.sender = weeks.sender AND links.semana_inicio = monday
