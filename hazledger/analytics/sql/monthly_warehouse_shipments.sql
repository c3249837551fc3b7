-- Picks, orders, items and units per month and warehouse.
-- uses: shipping_details
SELECT tran_date, month_name, Warehouse, count(*) AS pick_rows, count(DISTINCT order_number) AS order_count,
       count(DISTINCT item_number) AS item_count, sum(tran_qty)::BIGINT AS units
FROM shipping_details
GROUP BY ALL
