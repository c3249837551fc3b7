-- The window's picks of hazmat items.
-- uses: tagged_picks
SELECT * FROM tagged_picks WHERE hazmat_sprid = item_number
