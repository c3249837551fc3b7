-- The greatest value of each attribute per item, product, class and declaring supplier.
-- uses: reported_declarations
SELECT sprid AS SprID, prsku AS SKU, clid AS ClassID, clinternalref AS Internal_ref,
       supplierid AS Suppid, suname AS SupplierName,
       max(COLUMNS(* EXCLUDE (sprid, prsku, clid, clinternalref, prname, supplierid, suname)))
FROM reported_declarations
GROUP BY ALL
