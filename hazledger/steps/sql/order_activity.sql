-- Units, rows and latest pick per order.
-- uses: shipping_details
SELECT order_number AS Ordernumber, sum(tran_qty)::BIGINT AS Total_hazmat, count(*) AS pick_rows,
       max(start_tran_date) AS last_pick
FROM shipping_details
GROUP BY ALL
