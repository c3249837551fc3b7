-- Picks and units per warehouse, hazard class and hour.
-- uses: hazmat_picks
SELECT wh_id, hazard_class, date_trunc('hour', start_tran_date) AS hour_start, count(*) AS picks,
       sum(tran_qty)::BIGINT AS units
FROM hazmat_picks
GROUP BY ALL
