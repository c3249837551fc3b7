-- Values that their target lacks, per referring column.
WITH checked(source_column, cell, found) AS (
    SELECT 'inventory_quantity.sprid', sprid::VARCHAR, sprid IN (SELECT sprid FROM stock_product)
    FROM inventory_quantity
    UNION ALL
    SELECT 'hazmat_classification.sprid', sprid, sprid IN (SELECT sprid FROM stock_product) FROM hazmat_classification
    UNION ALL
    SELECT 'tran_log.item_number', item_number, item_number IN (SELECT sprid FROM stock_product) FROM tran_log
    UNION ALL
    SELECT 'stored_item.item_id', item_id, item_id IN (SELECT item_id FROM stock_product) FROM stored_item
    UNION ALL
    SELECT 'inventory_quantity.ownerid', ownerid, ownerid IN (SELECT sprownerid FROM catalog_supplier)
    FROM inventory_quantity
    UNION ALL
    SELECT 'inventory_quantity.whid', whid, whid IN (SELECT code_id FROM code_list WHERE list_name = 'wms_warehouse')
    FROM inventory_quantity
    UNION ALL
    SELECT 'hazmat_classification.prsku', prsku, prsku IN (SELECT prsku FROM product) FROM hazmat_classification
    UNION ALL
    SELECT 'supplier_part.prsku', prsku, prsku IN (SELECT prsku FROM product) FROM supplier_part
    UNION ALL
    SELECT 'supplier_part.supplierid', supplierid, supplierid IN (SELECT suid FROM catalog_supplier) FROM supplier_part
)
SELECT source_column, count(checked.source_column) AS row_count, row_count - count(cell) AS null_rows,
       count(cell) FILTER (found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT cell) FILTER (found IS NOT TRUE) AS orphan_values
FROM unnest(['inventory_quantity.sprid', 'hazmat_classification.sprid', 'tran_log.item_number', 'stored_item.item_id',
             'inventory_quantity.ownerid', 'inventory_quantity.whid', 'hazmat_classification.prsku',
             'supplier_part.prsku', 'supplier_part.supplierid']) AS referring(source_column)
LEFT JOIN checked USING (source_column)
GROUP BY source_column
