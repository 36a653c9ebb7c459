SELECT sucursal_id, fecha_cierre, sku, stock, stock_periodo.distribuidor
FROM stock_periodo LEFT JOIN ${dim_branch} USING (sucursal)
