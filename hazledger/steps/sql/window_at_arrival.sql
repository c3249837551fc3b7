-- The day 24 months before each log row's arrival.
SELECT tran_log_id, start_tran_date, loaded_at, (loaded_at - INTERVAL 24 MONTH)::DATE AS window_start FROM tran_log
