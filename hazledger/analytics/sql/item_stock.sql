-- Units and value per warehouse and item, with the warehouse also as the bin system spells it.
-- uses: quantity_on_hand
SELECT SprID, WHID, if(length(WHID) = 1, '0' || WHID, WHID) AS wh_id,
       sum(QtyInWarehouse)::BIGINT AS units, sum("Value") AS stock_value
FROM quantity_on_hand
GROUP BY ALL
