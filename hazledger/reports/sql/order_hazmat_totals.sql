-- Hazmat units per order.
-- uses: shipping_details
SELECT order_number AS Ordernumber, sum(tran_qty)::BIGINT AS Total_hazmat FROM shipping_details GROUP BY ALL
