-- Bins and warehouses whose physical stock breaks the storage rules, or cannot be held against them.
-- uses: item_classes, forbidden_pairs
WITH weights AS (
    SELECT sprid, max(haz_mat_weight) FILTER (isfinite(haz_mat_weight) AND haz_mat_weight > 0) AS weight
    FROM hazmat_classification GROUP BY sprid
),
lots AS (
    SELECT 'warehouse' AS scope, whid::VARCHAR AS site, NULL AS location_id, sprid, qtyinwarehouse AS units
    FROM inventory_quantity WHERE qtyinwarehouse > 0
    UNION ALL
    SELECT 'bin', wh_id, location_id, sprid, lot_qty
    FROM (SELECT DISTINCT * FROM stored_lot) JOIN (SELECT DISTINCT item_id, sprid FROM stock_product) USING (item_id)
    WHERE coalesce(lot_qty, 1) > 0 AND wh_id IS NOT NULL AND location_id IS NOT NULL
),
held AS (
    SELECT scope, if(length(site) = 1, '0' || site, site) AS wh_id, location_id, sprid, weight,
           sum(units)::BIGINT AS units
    FROM lots JOIN weights USING (sprid) GROUP BY ALL
),
classed AS (SELECT * FROM held JOIN item_classes USING (sprid)),
loads AS (
    SELECT scope, wh_id, location_id, hazard_class, count(*) AS item_count, sum(units)::BIGINT AS units,
           sum(units * weight) AS hazmat_weight, list(sprid) AS items
    FROM classed GROUP BY ALL
),
limited AS (
    SELECT loads.*, min(max_weight)::DOUBLE AS weight_limit
    FROM loads JOIN storage_limit AS l USING (scope, hazard_class)
    WHERE (l.wh_id IS NULL OR if(length(l.wh_id) = 1, '0' || l.wh_id, l.wh_id) = loads.wh_id)
      AND (l.location_id IS NULL OR scope = 'warehouse' OR l.location_id = loads.location_id)
    GROUP BY ALL
)
SELECT scope || '_over_limit' AS rule, wh_id, location_id, hazard_class, NULL::VARCHAR AS other_class, item_count,
       units, hazmat_weight, weight_limit
FROM limited WHERE round(hazmat_weight, 6) > weight_limit OR weight_limit <= 0
UNION ALL BY NAME
SELECT 'incompatible_in_bin' AS rule, wh_id, location_id, lesser AS hazard_class, greater AS other_class,
       one.item_count + if(lesser = greater, 0, other.item_count) AS item_count
FROM loads AS one JOIN loads AS other USING (wh_id, location_id)
JOIN forbidden_pairs ON lesser = one.hazard_class AND greater = other.hazard_class
WHERE list_unique(one.items || other.items) > 1
UNION ALL BY NAME
SELECT 'not_checkable' AS rule, wh_id, count(*) AS item_count, sum(units)::BIGINT AS units
FROM held
WHERE scope = 'warehouse' AND (weight IS NULL OR NOT EXISTS (FROM item_classes WHERE sprid = held.sprid))
GROUP BY wh_id
UNION ALL BY NAME
SELECT 'not_placed' AS rule, wh_id, count(*) AS item_count, sum(units)::BIGINT AS units
FROM held ANTI JOIN (FROM held WHERE scope = 'bin' AND units > 0) USING (wh_id, sprid)
WHERE scope = 'warehouse'
GROUP BY wh_id
