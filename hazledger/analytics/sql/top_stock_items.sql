-- The ten most valuable items of each warehouse.
-- uses: item_stock
SELECT WHID, (row_number() OVER (PARTITION BY WHID ORDER BY stock_value DESC, SprID))::INTEGER AS item_rank,
       SprID, units, stock_value
FROM item_stock
WHERE stock_value IS NOT NULL
QUALIFY item_rank <= 10
