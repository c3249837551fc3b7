-- The hazmat share of picks and orders per month and warehouse.
-- uses: pick_transactions
SELECT tran_date, Warehouse, count(*) AS pick_rows, count(hazmat_sprid) AS hazmat_rows,
       hazmat_rows / pick_rows AS hazmat_share, count(DISTINCT order_number) AS order_count,
       count(DISTINCT order_number) FILTER (hazmat_sprid IS NOT NULL) AS hazmat_orders,
       hazmat_orders + count(DISTINCT order_number) FILTER (hazmat_sprid IS NULL) - order_count AS mixed_orders
FROM pick_transactions
GROUP BY tran_date, Warehouse
