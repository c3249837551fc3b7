-- Each month's units in the shipping report, beside what summing the shipment summary gives.
-- uses: shipping_details, shipment_summary
WITH picked AS (
    SELECT tran_date, count(*) AS pick_rows, sum(tran_qty)::BIGINT AS units FROM shipping_details GROUP BY ALL
),
summed AS (
    SELECT tran_date, count(*) AS summary_rows, sum(tran_qty)::BIGINT AS summary_units,
           sum(Total_hazmat)::DECIMAL(38, 0) AS summed_order_totals
    FROM shipment_summary
    GROUP BY ALL
)
SELECT * FROM picked JOIN summed USING (tran_date)
