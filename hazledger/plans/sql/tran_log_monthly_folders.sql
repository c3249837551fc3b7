-- Rows received and movements stored per month.
-- uses: movements
SELECT date_trunc('month', start_tran_date)::DATE AS tran_month, sum(deliveries)::BIGINT AS rows_received,
       count(*) AS rows_stored, sum(tran_qty)::BIGINT AS units, max(arrival) AS last_arrival
FROM movements
GROUP BY ALL
