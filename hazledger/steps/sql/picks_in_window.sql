-- The window's picks.
-- uses: movements_in_window
SELECT * FROM movements_in_window WHERE tran_type = '301'
