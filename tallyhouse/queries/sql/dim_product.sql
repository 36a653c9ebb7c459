SELECT producto, sku, unidad FROM stock_periodo GROUP BY ALL
