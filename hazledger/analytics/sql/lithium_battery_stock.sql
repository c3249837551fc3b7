-- Stock of the items that any declaration calls lithium.
-- uses: quantity_on_hand, item_attributes
SELECT WHID, battery_comp, battery_shipment, count(DISTINCT SprID) AS item_count,
       sum(QtyInWarehouse)::BIGINT AS units,
       sum(QtyInWarehouse * weight_cells_batts) FILTER (isfinite(weight_cells_batts) AND weight_cells_batts > 0)
           AS battery_weight
FROM quantity_on_hand JOIN item_attributes USING (SprID)
WHERE SprID IN (SELECT sprid FROM hazmat_classification WHERE lithium_battery SIMILAR TO ' *[Yy]([Ee][Ss])? *')
GROUP BY ALL
