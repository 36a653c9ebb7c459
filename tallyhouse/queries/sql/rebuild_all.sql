-- The loaded tables take the place of the stored feeds.
WITH maestro AS MATERIALIZED ${raw_master},
    ventas AS MATERIALIZED ${raw_sales},
    stock_periodo AS MATERIALIZED ${raw_stock}
SELECT * FROM ${refresh_raw}
UNION ALL SELECT * FROM ${build_star}
UNION ALL SELECT * FROM ${build_marts}
