-- The log rows of the 24 months up to 2024-02-29.
SELECT * FROM tran_log WHERE start_tran_date BETWEEN TIMESTAMP '2022-02-28' AND TIMESTAMP '2024-02-29'
