-- Each movement of the log once, with its first arrival and its number of deliveries.
SELECT * EXCLUDE (loaded_at), min(loaded_at) AS arrival, count(*) AS deliveries FROM tran_log GROUP BY ALL
