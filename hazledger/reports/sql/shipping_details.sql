-- The distinct hazmat picks for customer orders in the window.
-- uses: pick_transactions
SELECT * FROM pick_transactions WHERE hazmat_sprid = item_number
