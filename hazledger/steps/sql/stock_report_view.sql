-- The stock report, before it is published.
-- uses: quantity_on_hand
SELECT * FROM quantity_on_hand
