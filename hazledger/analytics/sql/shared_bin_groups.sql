-- Items linked by chains of shared bins: each item's number spreads to the greater items that it reaches.
-- uses: hazmat_locations
WITH RECURSIVE placed AS (SELECT * FROM hazmat_locations WHERE location_id IS NOT NULL),
spread(wh_id, sprid, origin) AS (
    SELECT wh_id, sprid, sprid FROM placed
    UNION
    SELECT there.wh_id, there.sprid, origin
    FROM spread
    JOIN placed AS here USING (wh_id, sprid)
    JOIN placed AS there ON there.wh_id = here.wh_id AND there.location_id = here.location_id
    WHERE there.sprid > origin
),
members AS (SELECT wh_id, sprid, min(origin) AS group_id FROM spread GROUP BY ALL),
sizes AS (
    SELECT wh_id, group_id, count(DISTINCT sprid) AS group_items, count(DISTINCT location_id) AS group_bins
    FROM members JOIN placed USING (wh_id, sprid)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (wh_id, group_id)
