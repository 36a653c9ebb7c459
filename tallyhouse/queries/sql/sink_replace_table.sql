SELECT sku, min(producto) AS producto FROM stock_periodo WHERE sku IS NOT NULL GROUP BY sku
