-- Shipped items without stock, with their declared attributes.
-- uses: shipping_details, quantity_on_hand, item_attributes
SELECT item_number, count(*) AS pick_rows, count(DISTINCT order_number) AS order_count, sum(tran_qty)::BIGINT AS units,
       max(start_tran_date) AS last_pick, un_id_number, hazard_class, packing_group
FROM shipping_details JOIN item_attributes ON sprid = item_number
WHERE item_number NOT IN (SELECT SprID FROM quantity_on_hand)
GROUP BY ALL
