-- Stock without a pick in the 180 days up to 2024-02-29.
-- uses: item_stock
SELECT SprID, WHID, units, stock_value, max(start_tran_date) AS last_pick,
       (DATE '2024-02-29' - last_pick::DATE)::INTEGER AS idle_days
FROM item_stock
LEFT JOIN tran_log ON item_number = SprID AND tran_log.wh_id = item_stock.wh_id
    AND tran_type = '301' AND start_tran_date <= TIMESTAMP '2024-02-29'
GROUP BY SprID, WHID, units, stock_value
HAVING idle_days IS NULL OR idle_days >= 180
