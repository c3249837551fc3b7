-- Lots with their stocked item.
SELECT * FROM stored_item JOIN (SELECT DISTINCT * FROM stock_product) USING (item_id)
