-- The log rows that are picks.
SELECT * FROM tran_log WHERE tran_type = '301'
