-- The size of each published table.
-- uses: inventory_by_location, shipping_details, shipment_summary, supplier_details, quantity_on_hand
SELECT 'Hazmat_loc_DD' AS report, count(*) AS row_count, 33 AS column_count, count(DISTINCT SprID) AS item_count
FROM inventory_by_location
UNION ALL SELECT 'Hazmat_shipping_details', count(*), 13, count(DISTINCT item_number) FROM shipping_details
UNION ALL SELECT 'maintable', count(*), 28, count(DISTINCT item_number) FROM shipment_summary
UNION ALL SELECT 'Hazmat_supplier_details', count(*), 32, count(DISTINCT SprID) FROM supplier_details
UNION ALL SELECT 'Hazmat_quantity_OH', count(*), 19, count(DISTINCT SprID) FROM quantity_on_hand
