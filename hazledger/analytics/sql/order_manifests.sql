-- The sorted manifest lines of each order and warehouse.
-- uses: shipping_details, item_attributes
WITH lines AS (
    SELECT order_number, Warehouse, un_id_number, hazard_class, packing_group, sum(tran_qty)::BIGINT AS units
    FROM shipping_details JOIN item_attributes ON sprid = item_number
    GROUP BY ALL
)
SELECT order_number, Warehouse, sum(units)::BIGINT AS total_units,
       list(struct_pack(un_id_number, hazard_class, packing_group, units)
            ORDER BY un_id_number NULLS FIRST, hazard_class NULLS FIRST, packing_group NULLS FIRST) AS manifest
FROM lines
WHERE units > 0
GROUP BY ALL
