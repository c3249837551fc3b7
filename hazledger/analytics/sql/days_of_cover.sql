-- Available stock against the picks of the 90 days before 2024-02-29.
-- uses: quantity_on_hand, shipping_details
WITH supply AS (SELECT SprID, sum(QtyAvailable) AS available FROM quantity_on_hand GROUP BY ALL),
demand AS (
    SELECT item_number AS SprID, sum(tran_qty) AS picked
    FROM shipping_details
    WHERE start_date BETWEEN DATE '2023-12-01' AND DATE '2024-02-28'
    GROUP BY ALL
)
SELECT SprID, coalesce(available, 0)::BIGINT AS available_units, coalesce(picked, 0)::BIGINT AS picked_units,
       CASE WHEN picked_units > 0 THEN available_units * 90 / picked_units END AS cover_days
FROM supply FULL JOIN demand USING (SprID)
