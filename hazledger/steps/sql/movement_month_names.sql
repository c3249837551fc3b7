-- The month label of each log row.
SELECT tran_log_id, start_tran_date, strftime(start_tran_date, '%B %Y') AS month_name FROM tran_log
