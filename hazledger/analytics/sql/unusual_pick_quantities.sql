-- Picks of more than ten times their item's median.
-- uses: shipping_details
SELECT tran_log_id, start_tran_date, Warehouse, order_number, item_number, tran_qty,
       median(tran_qty::DOUBLE) OVER (PARTITION BY item_number) AS median_qty
FROM shipping_details
WHERE tran_qty > 0
QUALIFY tran_qty > 10 * median_qty
