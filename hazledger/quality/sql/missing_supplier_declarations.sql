-- Offers of live hazmat products that have no declaration by their supplier.
-- uses: supplier_catalog
SELECT offer.PrSKU, offer.SupplierID, bool_or(IsActive IS TRUE) AS any_active,
       count(DISTINCT declared.supplierid) AS declaring_suppliers
FROM supplier_catalog AS offer JOIN hazmat_classification AS declared ON declared.prsku = offer.PrSKU
WHERE prstatusname = 'Live Product' AND offer.SupplierID IS NOT NULL
GROUP BY offer.PrSKU, offer.SupplierID
HAVING count(*) FILTER (declared.supplierid = offer.SupplierID) = 0
