-- The window's picks per distinct indicator of their bin.
-- uses: picks_in_window
SELECT * FROM picks_in_window JOIN (SELECT DISTINCT * FROM bin_location) USING (wh_id, location_id)
