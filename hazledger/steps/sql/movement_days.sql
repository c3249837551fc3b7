-- The day of each log row.
SELECT tran_log_id, start_tran_date, start_tran_date::DATE AS start_date FROM tran_log
