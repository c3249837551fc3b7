-- Picks with several rows in the shipping report. Wrapping a value makes null count as one.
-- uses: shipping_details
SELECT tran_log_id, start_tran_date, item_number, tran_qty, order_number, count(*) AS report_rows,
       count(DISTINCT [item_hu_indicator]) AS indicator_count,
       count(DISTINCT struct_pack(order_id, store_order_number)) AS order_versions,
       count(DISTINCT [Warehouse]) AS label_count, tran_qty * (count(*) - 1) AS surplus_units
FROM shipping_details
GROUP BY tran_log_id, start_tran_date, item_number, tran_qty, order_number
HAVING count(*) > 1
