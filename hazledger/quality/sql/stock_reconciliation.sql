-- Snapshot units, what the report drops and repeats, and the reported units.
-- uses: hazmat_stock_rows, quantity_on_hand
WITH judged AS (
    SELECT whid::VARCHAR AS WHID, qtyinwarehouse AS units,
           (sprid IN (SELECT sprid FROM stock_product)) IS TRUE AS known_product,
           (whid IN (SELECT code_id FROM code_list WHERE list_name = 'wms_warehouse')) IS TRUE AS known_warehouse
    FROM hazmat_stock_rows
),
published AS (SELECT WHID, sum(QtyInWarehouse) AS reported FROM quantity_on_hand GROUP BY ALL)
SELECT WHID, sum(units)::BIGINT AS snapshot_units, sum(if(known_product, 0, units))::BIGINT AS unknown_product_units,
       sum(if(known_product AND NOT known_warehouse, units, 0))::BIGINT AS unknown_warehouse_units,
       (coalesce(reported, 0) - sum(if(known_product AND known_warehouse, units, 0)))::BIGINT AS repeated_units,
       coalesce(reported, 0)::BIGINT AS reported_units
FROM judged LEFT JOIN published USING (WHID)
GROUP BY WHID, reported
