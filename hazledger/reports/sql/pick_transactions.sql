-- The distinct picks for customer orders in the 24 months up to 2024-02-29.
-- uses: pick_deliveries
SELECT DISTINCT * EXCLUDE (loaded_at)
FROM pick_deliveries
WHERE start_tran_date BETWEEN TIMESTAMP '2022-02-28' AND TIMESTAMP '2024-02-29'
