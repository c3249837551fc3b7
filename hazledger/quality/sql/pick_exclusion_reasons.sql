-- Every log row under the first rule that excludes it.
WITH judged AS (
    SELECT wh_id, tran_qty, CASE
        WHEN tran_type IS DISTINCT FROM '301' THEN 'not_pick'
        WHEN (start_tran_date BETWEEN TIMESTAMP '2022-02-28' AND TIMESTAMP '2024-02-29') IS NOT TRUE THEN 'out_of_range'
        WHEN NOT EXISTS (FROM hazmat_classification WHERE sprid = item_number) THEN 'not_hazmat'
        WHEN NOT EXISTS (FROM bin_location AS bin WHERE bin.wh_id = entry.wh_id AND bin.location_id = entry.location_id)
            THEN 'unknown_bin'
        WHEN NOT EXISTS (FROM wms_order WHERE order_number = control_number) THEN 'unknown_order'
        WHEN NOT EXISTS (FROM wms_order WHERE order_number = control_number AND type_id IN (38, 414, 416, 419))
            THEN 'not_live_order'
        WHEN NOT EXISTS (FROM code_list WHERE list_name = 'warehouse' AND code_text = wh_id) THEN 'unknown_warehouse'
        ELSE 'reported'
    END AS outcome
    FROM tran_log AS entry
)
SELECT wh_id, outcome, count(*) AS log_rows, sum(tran_qty)::BIGINT AS units FROM judged GROUP BY ALL
