-- Hazmat per shop order.
-- uses: numbered_shipping
SELECT Store_order_num_int, count(DISTINCT order_number) AS order_count,
       count(DISTINCT Warehouse) AS warehouse_count, count(*) AS pick_rows, sum(tran_qty)::BIGINT AS units
FROM numbered_shipping
GROUP BY ALL
