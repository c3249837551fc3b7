-- The bins of hazmat items in the reported warehouses.
-- uses: hazmat_bins, bin_warehouses
SELECT * FROM hazmat_bins SEMI JOIN bin_warehouses USING (wh_id)
