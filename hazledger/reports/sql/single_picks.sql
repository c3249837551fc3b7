-- Each reported pick once per warehouse label, however many bin indicators and order versions list it.
-- uses: shipping_details
SELECT DISTINCT tran_log_id, start_tran_date, item_number, tran_qty, order_number, Warehouse FROM shipping_details
