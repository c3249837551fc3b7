-- Quantity sums before prices are joined.
-- uses: hazmat_stock_rows, owner_accounts
SELECT sprid AS SprID, sprprsku AS SprPrSKU, whid::VARCHAR AS WHID, code_label AS WH_Name, SprOwnerSuID, SuName,
       sum(qtyinwarehouse)::BIGINT AS QtyInWarehouse, sum(qtyonhand)::BIGINT AS QtyOnHand,
       sum(qtyonhold)::BIGINT AS QtyOnHold, sum(qtyavailableforsale)::BIGINT AS QtyAvailable,
       sum(qtyunprocessedadjustments)::BIGINT AS QtyUnprocessedAdjustments,
       sum(qtyunprocessedcyclecount)::BIGINT AS QtyUnprocessedCycleCount
FROM hazmat_stock_rows
JOIN stock_product USING (sprid)
JOIN code_list ON list_name = 'wms_warehouse' AND code_id = whid
LEFT JOIN owner_accounts USING (ownerid)
GROUP BY ALL
