-- Units and hazardous weight per warehouse, UN number and packing group.
-- uses: quantity_on_hand, item_attributes
WITH weighed AS (
    SELECT *, CASE WHEN isfinite(haz_mat_weight) AND haz_mat_weight > 0 THEN haz_mat_weight END AS weight
    FROM quantity_on_hand JOIN item_attributes USING (SprID)
)
SELECT WHID, un_id_number, packing_group, count(DISTINCT SprID) AS item_count,
       sum(QtyInWarehouse)::BIGINT AS units, sum(QtyInWarehouse * weight) AS hazmat_weight,
       coalesce(sum(QtyInWarehouse) FILTER (weight IS NULL), 0)::BIGINT AS unweighed_units
FROM weighed
GROUP BY ALL
