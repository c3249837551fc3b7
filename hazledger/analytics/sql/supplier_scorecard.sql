-- Products, owned stock and picks per supplier of the supplier report.
-- uses: supplier_details, quantity_on_hand, shipping_details
WITH sellers AS (SELECT PrSKU, count(DISTINCT SupplierID) AS sellers FROM supplier_details GROUP BY ALL),
owned AS (SELECT SprOwnerSuID AS SupplierID, sum(QtyInWarehouse) AS owned FROM quantity_on_hand GROUP BY ALL),
picked AS (
    SELECT SupplierID, sum(tran_qty) AS picked
    FROM (SELECT DISTINCT SupplierID, SprID FROM supplier_details) JOIN shipping_details ON item_number = SprID
    GROUP BY ALL
)
SELECT SupplierID, count(DISTINCT PrSKU) AS product_count, count(DISTINCT PrSKU) FILTER (IsActive) AS active_products,
       count(DISTINCT PrSKU) FILTER (sellers = 1) AS sole_source_products,
       coalesce(max(owned), 0)::BIGINT AS owned_units, coalesce(max(picked), 0)::BIGINT AS picked_units
FROM supplier_details
JOIN sellers USING (PrSKU)
LEFT JOIN owned USING (SupplierID)
LEFT JOIN picked USING (SupplierID)
GROUP BY SupplierID
