-- Positive snapshot rows with their owner's optional prices.
-- uses: stock_rows_with_owner
SELECT stock.*, sprwholesale AS Unit_Wholesale, price_copies
FROM stock_rows_with_owner AS stock
LEFT JOIN (SELECT *, count(*) AS price_copies FROM supplier_stock_product GROUP BY ALL) AS price
    ON price.sprid = stock.sprid AND sprsuid = SprOwnerSuID
