-- The stock report ranked by warehouse number and item.
-- uses: quantity_on_hand
SELECT rank() OVER (ORDER BY WHID::BIGINT, SprID) AS sort_rank,
       SprID, SprPrSKU, WHID, WH_Name, Unit_Wholesale, SprOwnerSuID, SuName, QtyInWarehouse, "Value"
FROM quantity_on_hand
