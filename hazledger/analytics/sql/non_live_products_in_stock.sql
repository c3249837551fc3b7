-- Stock of products without a live catalog row.
-- uses: quantity_on_hand, supplier_catalog
WITH held AS (
    SELECT SprPrSKU, WHID, sum(QtyInWarehouse)::BIGINT AS units, sum("Value") AS stock_value
    FROM quantity_on_hand
    WHERE SprPrSKU IS NOT NULL
    GROUP BY ALL
)
SELECT SprPrSKU, WHID, count(PrSKU) > 0 AS in_catalog, max(listed.prstatusname) AS prstatusname,
       max(listed.Status_Reason) AS Status_Reason, units, stock_value
FROM held LEFT JOIN supplier_catalog AS listed ON PrSKU = SprPrSKU
GROUP BY SprPrSKU, WHID, units, stock_value
HAVING count(*) FILTER (listed.prstatusname = 'Live Product') = 0
