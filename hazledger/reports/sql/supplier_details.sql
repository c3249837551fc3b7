-- Live catalog rows beside what their supplier declared for the product.
-- uses: supplier_catalog, supplier_attributes
SELECT *
FROM supplier_catalog
JOIN supplier_attributes ON PrSKU = SKU AND SupplierID = Suppid AND prstatusname = 'Live Product'
