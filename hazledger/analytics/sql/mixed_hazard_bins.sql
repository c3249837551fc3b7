-- Bins with items of several hazard classes.
-- uses: hazmat_locations, item_attributes
SELECT wh_id, location_id, list_sort(list_distinct(list(hazard_class))) AS hazard_classes, count(*) AS item_count,
       count(*) FILTER (hazard_class IS NULL) AS unknown_class_items
FROM hazmat_locations JOIN item_attributes USING (sprid)
WHERE location_id IS NOT NULL
GROUP BY wh_id, location_id
HAVING count(DISTINCT hazard_class) > 1
