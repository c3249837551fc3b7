-- Live hazmat products by country and hazard class.
-- uses: supplier_details
SELECT cylongname, Hazard_Classm, count(DISTINCT PrSKU) AS product_count, count(DISTINCT SupplierID) AS supplier_count,
       count(DISTINCT PrSKU) FILTER (sudropship AND IsActive) AS dropship_products
FROM supplier_details
GROUP BY ALL
