-- Shipping rows with their order's total.
-- uses: shipping_details
SELECT *, (sum(tran_qty) OVER (PARTITION BY order_number))::BIGINT AS Total_hazmat FROM shipping_details
