-- The location report, before it is published.
-- uses: inventory_by_location
SELECT * FROM inventory_by_location
