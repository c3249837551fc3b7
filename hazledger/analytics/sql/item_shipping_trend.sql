-- Monthly units per item beside earlier months. The report begins in February 2022.
-- uses: shipping_details
WITH monthly AS (
    SELECT item_number, tran_date, coalesce(sum(tran_qty), 0)::BIGINT AS units FROM shipping_details GROUP BY ALL
)
SELECT this.*,
       CASE WHEN this.tran_date >= DATE '2022-03-01' THEN coalesce(last_month.units, 0) END AS previous_month_units,
       CASE WHEN this.tran_date >= DATE '2023-02-01' THEN coalesce(last_year.units, 0) END AS previous_year_units,
       (sum(this.units) OVER (PARTITION BY this.item_number ORDER BY this.tran_date))::BIGINT AS running_units
FROM monthly AS this
LEFT JOIN monthly AS last_month
    ON last_month.item_number = this.item_number AND last_month.tran_date = this.tran_date - INTERVAL 1 MONTH
LEFT JOIN monthly AS last_year
    ON last_year.item_number = this.item_number AND last_year.tran_date = this.tran_date - INTERVAL 1 YEAR
