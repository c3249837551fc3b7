-- Items by descending value, with the cumulative share.
-- uses: quantity_on_hand
WITH items AS (SELECT SprID, sum("Value") AS stock_value FROM quantity_on_hand GROUP BY ALL HAVING stock_value > 0)
SELECT SprID, row_number() OVER ranked AS item_rank, stock_value, sum(stock_value) OVER ranked AS cumulative_value,
       cumulative_value::DOUBLE / (sum(stock_value) OVER ())::DOUBLE AS cumulative_share
FROM items
WINDOW ranked AS (ORDER BY stock_value DESC, SprID)
