-- The window's picks with the hazmat tag.
-- uses: picks_in_window, hazmat_items
SELECT picks_in_window.*, SprID AS hazmat_sprid FROM picks_in_window LEFT JOIN hazmat_items ON SprID = item_number
