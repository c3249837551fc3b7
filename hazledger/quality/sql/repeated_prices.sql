-- Hazmat items with several price rows of one supplier.
-- uses: quantity_on_hand
WITH repeated AS (
    SELECT sprid, sprsuid, count(*) AS price_rows, count(DISTINCT sprwholesale) AS price_count,
           min(sprwholesale) AS min_price, max(sprwholesale) AS max_price
    FROM supplier_stock_product SEMI JOIN hazmat_classification USING (sprid)
    WHERE sprsuid IS NOT NULL
    GROUP BY ALL
),
reported AS (SELECT SprID, SprOwnerSuID AS sprsuid, sum(QtyInWarehouse) AS units FROM quantity_on_hand GROUP BY ALL)
SELECT repeated.*, coalesce(units, 0)::BIGINT AS reported_units,
       reported_units - reported_units // price_rows AS surplus_units
FROM repeated LEFT JOIN reported USING (sprid, sprsuid)
WHERE price_rows > 1
