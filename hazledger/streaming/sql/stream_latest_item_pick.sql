-- The latest pick per item and warehouse.
-- uses: hazmat_picks
SELECT DISTINCT ON (item_number, wh_id)
       item_number, wh_id, start_tran_date, tran_log_id, location_id, control_number, tran_qty
FROM hazmat_picks
ORDER BY start_tran_date DESC, tran_log_id DESC NULLS LAST, location_id DESC NULLS LAST,
         control_number DESC NULLS LAST, tran_qty DESC NULLS LAST
