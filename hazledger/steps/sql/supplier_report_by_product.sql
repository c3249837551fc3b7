-- The supplier report in the order of its products.
-- uses: supplier_details
SELECT * FROM supplier_details ORDER BY PrSKU, SupplierID, SprID NULLS FIRST
