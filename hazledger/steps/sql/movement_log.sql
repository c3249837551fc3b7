-- The raw log.
SELECT * FROM tran_log
