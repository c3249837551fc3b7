-- Snapshot rows with units in the warehouse.
SELECT * FROM inventory_quantity WHERE qtyinwarehouse > 0
