-- Null, blank and padded values per column. Unpivoting leaves the nulls out.
WITH cells(table_name, column_name, cell) AS (
    SELECT 'tran_log', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM tran_log) ON *)
    UNION ALL
    SELECT 'wms_order', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM wms_order) ON *)
    UNION ALL
    SELECT 'bin_location', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM bin_location) ON *)
    UNION ALL
    SELECT 'stored_item', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM stored_item) ON *)
    UNION ALL
    SELECT 'inventory_quantity', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM inventory_quantity) ON *)
    UNION ALL
    SELECT 'stock_product', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM stock_product) ON *)
    UNION ALL
    SELECT 'supplier_stock_product', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM supplier_stock_product) ON *)
    UNION ALL
    SELECT 'hazmat_classification', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM hazmat_classification) ON *)
    UNION ALL
    SELECT 'product', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM product) ON *)
    UNION ALL
    SELECT 'supplier_part', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM supplier_part) ON *)
    UNION ALL
    SELECT 'catalog_supplier', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM catalog_supplier) ON *)
    UNION ALL
    SELECT 'code_list', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM code_list) ON *)
),
sizes(table_name, row_count) AS (
    SELECT 'tran_log', count(*) FROM tran_log
    UNION ALL SELECT 'wms_order', count(*) FROM wms_order
    UNION ALL SELECT 'bin_location', count(*) FROM bin_location
    UNION ALL SELECT 'stored_item', count(*) FROM stored_item
    UNION ALL SELECT 'inventory_quantity', count(*) FROM inventory_quantity
    UNION ALL SELECT 'stock_product', count(*) FROM stock_product
    UNION ALL SELECT 'supplier_stock_product', count(*) FROM supplier_stock_product
    UNION ALL SELECT 'hazmat_classification', count(*) FROM hazmat_classification
    UNION ALL SELECT 'product', count(*) FROM product
    UNION ALL SELECT 'supplier_part', count(*) FROM supplier_part
    UNION ALL SELECT 'catalog_supplier', count(*) FROM catalog_supplier
    UNION ALL SELECT 'code_list', count(*) FROM code_list
)
SELECT table_name, column_name, row_count, row_count - count(cell) AS null_count,
       CASE WHEN data_type = 'VARCHAR' THEN count(*) FILTER (cell SIMILAR TO ' *') END AS blank_count,
       CASE WHEN data_type = 'VARCHAR' THEN count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)) END AS padded_count
FROM sizes
JOIN information_schema.columns USING (table_name)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, row_count, data_type
