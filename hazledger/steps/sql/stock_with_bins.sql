-- Stock rows per bin.
-- uses: quantity_on_hand, hazmat_locations
SELECT stock.*, location_id
FROM quantity_on_hand AS stock LEFT JOIN hazmat_locations AS bin ON bin.sprid = stock.SprID AND wh_id = WHID
