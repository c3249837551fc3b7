-- The log without redeliveries.
SELECT DISTINCT * EXCLUDE (loaded_at) FROM tran_log
