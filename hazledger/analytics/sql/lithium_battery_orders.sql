-- The lithium batteries that each warehouse picked for an order, against a weight limit of 5.
-- uses: single_picks
WITH batteries AS (
    SELECT sprid, max(weight_cells_batts) FILTER (isfinite(weight_cells_batts) AND weight_cells_batts > 0) AS weight
    FROM hazmat_classification
    GROUP BY sprid
    HAVING bool_or(regexp_full_match(lithium_battery, ' *[Yy]([Ee][Ss])? *'))
),
lines AS (
    SELECT order_number, Warehouse, item_number, weight, sum(tran_qty)::BIGINT AS picked
    FROM single_picks JOIN batteries ON sprid = item_number
    GROUP BY ALL
),
orders AS (
    SELECT order_number, Warehouse, count(*) AS item_count, sum(picked)::BIGINT AS units,
           sum(picked * weight) AS battery_weight, sum(if(weight IS NULL, picked, 0))::BIGINT AS unweighed_units
    FROM lines
    WHERE picked > 0
    GROUP BY ALL
)
SELECT *, CASE WHEN round(battery_weight, 6) > 5 THEN 'over_limit' WHEN unweighed_units > 0 THEN 'unknown'
               ELSE 'within_limit' END AS verdict
FROM orders
