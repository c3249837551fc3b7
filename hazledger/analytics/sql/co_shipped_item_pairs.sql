-- Items that share at least two orders, counted the plain way.
-- uses: shipping_details, item_attributes
WITH lines AS (
    SELECT order_number, item_number, hazard_class, count(*) OVER (PARTITION BY item_number) AS item_orders
    FROM (SELECT DISTINCT order_number, item_number FROM shipping_details)
    JOIN item_attributes ON sprid = item_number
)
SELECT a.item_number AS item_a, b.item_number AS item_b, a.hazard_class AS class_a, b.hazard_class AS class_b,
       count(*) AS shared_orders,
       count(*) * (SELECT count(DISTINCT order_number) FROM lines) / (a.item_orders * b.item_orders) AS lift
FROM lines AS a JOIN lines AS b ON a.order_number = b.order_number AND a.item_number < b.item_number
GROUP BY item_a, item_b, class_a, class_b, a.item_orders, b.item_orders
HAVING count(*) >= 2
