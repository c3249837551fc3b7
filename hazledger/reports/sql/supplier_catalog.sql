-- Products per class and supplier, with their labels.
WITH classed AS (SELECT *, unnest(clids) AS clid FROM product)
SELECT DISTINCT classed.prsku AS PrSKU, prname, prcyid, country.code_label AS cylongname,
       status.code_label AS prstatusname, coalesce(scan_sell.code_label, discontinued.code_label) AS Status_Reason,
       supplierid AS SupplierID, suname, isactive AS IsActive, sudropship, suid, suparentsuid AS SuParentSuID,
       kind.code_label AS ClInternalRef, clid, prbclgid AS PrBclgID, sugenerallocation
FROM classed
JOIN code_list AS status ON status.list_name = 'product_status' AND status.code_id = prstatus
JOIN code_list AS kind ON kind.list_name = 'product_class' AND kind.code_id = clid
LEFT JOIN code_list AS country ON country.list_name = 'country' AND country.code_id = prcyid
LEFT JOIN code_list AS scan_sell ON scan_sell.list_name = 'scan_sell_reason' AND scan_sell.code_id = pracsid
LEFT JOIN code_list AS discontinued ON discontinued.list_name = 'discontinued_reason' AND discontinued.code_id = prdrid
LEFT JOIN supplier_part ON supplier_part.prsku = classed.prsku
LEFT JOIN catalog_supplier ON suid = supplierid
