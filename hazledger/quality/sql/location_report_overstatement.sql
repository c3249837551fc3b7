-- The sums of the two stock reports side by side.
-- uses: quantity_on_hand, inventory_by_location
WITH stock AS (
    SELECT WHID, count(*) AS stock_rows, sum(QtyInWarehouse)::BIGINT AS stock_units, sum("Value") AS stock_value
    FROM quantity_on_hand GROUP BY ALL
),
located AS (
    SELECT WHID, count(*) AS location_rows, sum(QtyInWarehouse)::BIGINT AS location_units,
           sum("Value") AS location_value
    FROM inventory_by_location GROUP BY ALL
)
SELECT *, location_units / stock_units AS overstatement FROM stock JOIN located USING (WHID)
