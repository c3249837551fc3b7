-- The ten most shipped items per month and hazard class.
-- uses: shipping_details, item_attributes
WITH monthly AS (
    SELECT tran_date, hazard_class, item_number, sum(tran_qty)::BIGINT AS units,
           count(DISTINCT order_number) AS order_count
    FROM shipping_details JOIN item_attributes ON sprid = item_number
    GROUP BY ALL
)
SELECT tran_date, hazard_class,
       (row_number() OVER (PARTITION BY tran_date, hazard_class ORDER BY units DESC, item_number))::INTEGER
           AS item_rank,
       item_number, units, order_count
FROM monthly
WHERE units > 0
QUALIFY item_rank <= 10
