-- Per order: its hazmat picks in the window, those without a known bin or order, and what is reported of them.
-- uses: movements, hazmat_items, shipping_details
WITH picks AS (
    SELECT control_number, count(*) AS picks, count(*) FILTER (known_bin IS NULL) AS awaiting_bin,
           count(*) FILTER (order_number IS NULL) AS awaiting_order
    FROM movements
    SEMI JOIN hazmat_items ON SprID = item_number
    LEFT JOIN (SELECT DISTINCT wh_id, location_id, true AS known_bin FROM bin_location) USING (wh_id, location_id)
    LEFT JOIN (SELECT DISTINCT order_number FROM wms_order) ON order_number = control_number
    WHERE tran_type = '301' AND start_tran_date BETWEEN TIMESTAMP '2022-02-28' AND TIMESTAMP '2024-02-29'
    GROUP BY control_number
),
reported AS (SELECT order_number, count(*) AS n, sum(tran_qty)::BIGINT AS units FROM shipping_details GROUP BY ALL)
SELECT picks.*, coalesce(n, 0) AS report_rows, units AS Total_hazmat
FROM picks LEFT JOIN reported ON order_number = control_number
