-- Runs of picks without a pause of more than 30 minutes.
-- uses: hazmat_picks
WITH paused AS (
    SELECT *, start_tran_date > lag(start_tran_date) OVER (PARTITION BY wh_id ORDER BY start_tran_date)
                                + INTERVAL 30 MINUTE AS after_break
    FROM hazmat_picks
),
numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY wh_id ORDER BY start_tran_date) AS wave FROM paused
)
SELECT wh_id, min(start_tran_date) AS wave_start, max(start_tran_date) AS wave_end, count(*) AS picks,
       sum(tran_qty)::BIGINT AS units
FROM numbered
GROUP BY wh_id, wave
