-- Hazmat picks of the last 90 days from a bin in which the bin system does not have the item.
-- uses: hazmat_bins
WITH picks AS (
    SELECT DISTINCT * EXCLUDE (loaded_at)
    FROM tran_log
    WHERE tran_type = '301' AND start_tran_date BETWEEN TIMESTAMP '2023-12-01' AND TIMESTAMP '2024-02-29'
      AND wh_id IS NOT NULL AND location_id IS NOT NULL AND item_number IN (SELECT sprid FROM hazmat_classification)
)
SELECT wh_id, location_id, item_number AS sprid, count(*) AS picks, sum(tran_qty)::BIGINT AS units,
       max(start_tran_date) AS last_pick
FROM picks
ANTI JOIN hazmat_bins AS bins
    ON bins.wh_id = picks.wh_id AND bins.location_id = picks.location_id AND bins.sprid = picks.item_number
GROUP BY ALL
