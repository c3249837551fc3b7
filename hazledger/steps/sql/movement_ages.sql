-- The age of each log row on 2024-02-29.
SELECT tran_log_id, start_tran_date, (DATE '2024-02-29' - start_tran_date::DATE)::INTEGER AS age_days FROM tran_log
