-- Hazmat stock and its value. Every row of every lookup counts, repeats included.
WITH sums AS (
    SELECT stock.sprid AS SprID, item.sprprsku AS SprPrSKU, stock.whid::VARCHAR AS WHID,
           site.code_label AS WH_Name, price.sprwholesale AS Unit_Wholesale,
           account.suid AS SprOwnerSuID, account.suname AS SuName,
           sum(stock.qtyinwarehouse)::BIGINT AS present, sum(stock.qtyonhand)::BIGINT AS on_hand,
           sum(stock.qtyonhold)::BIGINT AS held, sum(stock.qtyavailableforsale)::BIGINT AS available,
           sum(stock.qtyunprocessedadjustments)::BIGINT AS adjustments,
           sum(stock.qtyunprocessedcyclecount)::BIGINT AS cycle_counts
    FROM inventory_quantity AS stock
    SEMI JOIN hazmat_classification AS declared ON declared.sprid = stock.sprid
    JOIN stock_product AS item ON item.sprid = stock.sprid
    JOIN code_list AS site ON site.list_name = 'wms_warehouse' AND site.code_id = stock.whid
    LEFT JOIN catalog_supplier AS account ON account.sprownerid = stock.ownerid
    LEFT JOIN supplier_stock_product AS price ON price.sprid = stock.sprid AND price.sprsuid = account.suid
    WHERE stock.qtyinwarehouse > 0
    GROUP BY ALL
)
SELECT SprID, SprPrSKU, WHID, WH_Name, Unit_Wholesale, (Unit_Wholesale * present)::DECIMAL(33, 2) AS "Value",
       SprOwnerSuID, SuName, present AS QtyInWarehouse, on_hand AS QtyOnHand, held AS QtyOnHold,
       available AS QtyAvailable, adjustments AS QtyUnprocessedAdjustments,
       cycle_counts AS QtyUnprocessedCycleCount, present - adjustments AS QtyActual,
       QtyActual - cycle_counts AS QtyActualLessCycle,
       (Unit_Wholesale * available)::DECIMAL(33, 2) AS Available_Value,
       (Unit_Wholesale * QtyActual)::DECIMAL(33, 2) AS Total_Value,
       (Unit_Wholesale * QtyActualLessCycle)::DECIMAL(33, 2) AS Total_Value_Less_Cycle
FROM sums
