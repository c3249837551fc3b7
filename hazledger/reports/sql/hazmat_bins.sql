-- The bins of hazmat items in any warehouse.
SELECT DISTINCT wh_id, sprid, location_id
FROM stored_item
JOIN stock_product USING (item_id)
SEMI JOIN hazmat_classification USING (sprid)
