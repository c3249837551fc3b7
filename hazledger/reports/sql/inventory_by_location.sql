-- Stock rows repeated per group of product attributes and per bin.
-- uses: quantity_on_hand, product_attributes, hazmat_locations
SELECT stock.*, merged.ClInternalRef, merged.prname, merged.Hazmat_Goods, merged.clid,
       merged.* EXCLUDE (SprID, prsku, clid, ClInternalRef, prname, Hazmat_Goods), bin.location_id
FROM quantity_on_hand AS stock
JOIN product_attributes AS merged ON merged.SprID = stock.SprID
LEFT JOIN hazmat_locations AS bin ON bin.sprid = stock.SprID AND bin.wh_id = stock.WHID
