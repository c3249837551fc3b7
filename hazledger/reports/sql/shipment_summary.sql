-- Picks with their order's total, taken before stocked attributes repeat any row.
-- uses: numbered_shipping, stocked_product_attributes
WITH totalled AS (
    SELECT *, order_number AS Ordernumber, (sum(tran_qty) OVER (PARTITION BY order_number))::BIGINT AS Total_hazmat
    FROM numbered_shipping
)
SELECT * FROM totalled LEFT JOIN stocked_product_attributes ON SprID = item_number
