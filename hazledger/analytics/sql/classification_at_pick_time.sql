-- Picks by the declarations that had arrived when they were made.
-- uses: shipping_details, item_attributes
WITH known AS (
    SELECT item_number, start_tran_date, count(sprid) > 0 AS classified_then, max(hazard_class) AS class_then
    FROM (SELECT DISTINCT item_number, start_tran_date FROM shipping_details)
    LEFT JOIN hazmat_classification
        ON sprid = item_number AND coalesce(loaded_at, TIMESTAMP '-infinity') <= start_tran_date
    GROUP BY item_number, start_tran_date
)
SELECT item_number, classified_then, class_then, hazard_class AS class_now, count(*) AS pick_rows,
       sum(tran_qty)::BIGINT AS units, min(start_tran_date) AS first_pick, max(start_tran_date) AS last_pick
FROM shipping_details
JOIN known USING (item_number, start_tran_date)
JOIN item_attributes ON sprid = item_number
GROUP BY ALL
