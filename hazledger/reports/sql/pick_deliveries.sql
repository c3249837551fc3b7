-- Every delivery of a pick for a customer order, of any date, in the shape of the shipping report.
-- uses: hazmat_items
SELECT tran_log_id, start_tran_date::DATE AS start_date, strftime(start_tran_date, '%B %Y') AS month_name,
       start_tran_date, date_trunc('month', start_tran_date)::DATE AS tran_date,
       wh_id || ' - ' || code_label AS Warehouse, item_number, tran_qty, item_hu_indicator,
       order_number, order_id, store_order_number, SprID AS hazmat_sprid, loaded_at
FROM tran_log
JOIN bin_location USING (wh_id, location_id)
JOIN wms_order ON order_number = control_number AND type_id IN (38, 414, 416, 419)
JOIN code_list ON list_name = 'warehouse' AND code_text = wh_id
LEFT JOIN hazmat_items ON SprID = item_number
WHERE tran_type = '301'
