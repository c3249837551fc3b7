-- Late and repeated deliveries of picks per warehouse and month.
-- uses: movements
SELECT wh_id, date_trunc('month', start_tran_date)::DATE AS tran_month, count(*) AS picks,
       count(*) FILTER (deliveries > 1) AS redelivered_picks,
       count(*) FILTER (arrival::DATE > start_tran_date::DATE) AS late_picks,
       floor(max(epoch_us(arrival) - epoch_us(start_tran_date)) / 1000000)::BIGINT AS max_delay_seconds
FROM movements
WHERE tran_type = '301' AND start_tran_date IS NOT NULL
GROUP BY ALL
