-- The month of each log row.
SELECT tran_log_id, start_tran_date, date_trunc('month', start_tran_date)::DATE AS tran_date FROM tran_log
