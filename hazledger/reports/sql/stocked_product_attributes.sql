-- The product columns of the location report, without repeats.
-- uses: inventory_by_location
SELECT DISTINCT SprID, SprPrSKU, ClInternalRef, prname, clid, Hazmat_Goods, UN_ID_NUMBERm, Battery_included,
       Hazard_Classm, Packing_Groupm, Haz_Mat_Weightm, Lithium_Batterym
FROM inventory_by_location
