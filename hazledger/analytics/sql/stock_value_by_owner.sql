-- Stock and its four valuations per owning supplier.
-- uses: quantity_on_hand
SELECT SprOwnerSuID, max(SuName) AS supplier_name, count(DISTINCT SprID) AS item_count,
       count(DISTINCT WHID) AS warehouse_count, sum(QtyInWarehouse)::BIGINT AS units,
       coalesce(sum(QtyInWarehouse) FILTER (Unit_Wholesale IS NULL), 0)::BIGINT AS unpriced_units,
       sum("Value") AS stock_value, sum(Available_Value) AS available_value, sum(Total_Value) AS total_value,
       sum(Total_Value_Less_Cycle) AS total_value_less_cycle
FROM quantity_on_hand
GROUP BY ALL
