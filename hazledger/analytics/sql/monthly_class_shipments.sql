-- Orders, units and hazardous weight per month, hazard class and packing group.
-- uses: shipping_details, item_attributes
SELECT tran_date, hazard_class, packing_group, count(DISTINCT order_number) AS order_count,
       sum(tran_qty)::BIGINT AS units,
       sum(tran_qty * haz_mat_weight) FILTER (isfinite(haz_mat_weight) AND haz_mat_weight > 0) AS hazmat_weight
FROM shipping_details JOIN item_attributes ON sprid = item_number
WHERE tran_qty > 0
GROUP BY ALL
