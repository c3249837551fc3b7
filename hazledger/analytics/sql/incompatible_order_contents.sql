-- Orders for which one warehouse picked different items of classes that must be kept apart, or of no known class.
-- uses: single_picks, item_classes, forbidden_pairs
WITH lines AS (
    SELECT order_number, Warehouse, item_number AS sprid FROM single_picks GROUP BY ALL HAVING sum(tran_qty) > 0
),
classes AS (
    SELECT order_number, Warehouse, hazard_class, list(sprid) AS items
    FROM lines LEFT JOIN item_classes USING (sprid) GROUP BY ALL
)
SELECT one.order_number, one.Warehouse, lesser AS hazard_class, greater AS other_class,
       len(one.items) + if(lesser = greater, 0, len(other.items)) AS item_count
FROM classes AS one
JOIN classes AS other ON one.order_number = other.order_number AND one.Warehouse IS NOT DISTINCT FROM other.Warehouse
JOIN forbidden_pairs ON lesser = one.hazard_class AND greater = other.hazard_class
WHERE list_unique(one.items || other.items) > 1
UNION ALL
SELECT order_number, Warehouse, NULL, NULL, max(len(items)) FILTER (hazard_class IS NULL) AS unknown
FROM classes GROUP BY order_number, Warehouse HAVING unknown > 0 AND sum(len(items)) > 1
