-- Snapshot rows with their warehouse as text.
SELECT *, whid::VARCHAR AS warehouse_text FROM inventory_quantity
