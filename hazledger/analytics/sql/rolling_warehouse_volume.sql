-- Every warehouse and day, with the picks of the 28 days that end on it.
-- uses: shipping_details
WITH calendar AS (
    SELECT Warehouse, unnest(generate_series(DATE '2022-02-28', DATE '2024-02-29', INTERVAL 1 DAY))::DATE AS start_date
    FROM (SELECT DISTINCT Warehouse FROM shipping_details)
)
SELECT calendar.*, coalesce(sum(tran_qty) FILTER (pick.start_date = calendar.start_date), 0)::BIGINT AS units,
       coalesce(sum(tran_qty), 0)::BIGINT AS units_28d, count(DISTINCT order_number) AS orders_28d
FROM calendar
LEFT JOIN shipping_details AS pick ON pick.Warehouse IS NOT DISTINCT FROM calendar.Warehouse
    AND pick.start_date BETWEEN calendar.start_date - 27 AND calendar.start_date
GROUP BY calendar.Warehouse, calendar.start_date
