-- Stock by warehouse and hazard class at four grains.
-- uses: quantity_on_hand, item_attributes
SELECT ['warehouse_class', 'warehouse', 'class', 'total'][grouping(WHID, hazard_class) + 1] AS grain,
       WHID, hazard_class, count(DISTINCT SprID) AS item_count, sum(QtyInWarehouse)::BIGINT AS units,
       sum(QtyAvailable)::BIGINT AS available_units, sum("Value") AS stock_value
FROM quantity_on_hand JOIN item_attributes USING (SprID)
GROUP BY CUBE (WHID, hazard_class)
HAVING count(*) > 0
