-- The figures of the dashboard's standard tiles, without filters.
-- uses: quantity_on_hand, inventory_by_location, shipping_details, supplier_details
-- uses: order_hazmat_totals
WITH hazards AS (
    SELECT SprID, string_agg(DISTINCT Hazard_Classm, ' / ' ORDER BY Hazard_Classm) AS hazard_class,
           bool_or(Hazard_Classm = '3') AS flammable, bool_or(Packing_Groupm = 'I') AS high_danger
    FROM inventory_by_location GROUP BY SprID
),
stock AS (
    SELECT *, if(length(WHID) = 1, '0' || WHID, WHID) AS site FROM quantity_on_hand JOIN hazards USING (SprID)
),
tiles(tile, cell, measures, figures) AS (
    SELECT 'stock_total', 'all', ['stock_value', 'units', 'items'],
           [sum("Value"), sum(QtyInWarehouse)::BIGINT, count(DISTINCT SprID)]
    FROM stock
    UNION ALL
    SELECT 'stock_by_warehouse', 'warehouse=' || site, ['stock_value', 'units', 'available_units'],
           [sum("Value"), sum(QtyInWarehouse)::BIGINT, sum(QtyAvailable)::BIGINT]
    FROM stock GROUP BY site
    UNION ALL
    SELECT 'stock_by_class', 'hazard_class=' || coalesce(hazard_class, '(unknown)'), ['stock_value', 'units'],
           [sum("Value"), sum(QtyInWarehouse)::BIGINT]
    FROM stock GROUP BY hazard_class
    UNION ALL
    SELECT 'flammable_liquids', 'hazard_class=' || hazard_class || ', warehouse=' || site, ['units'],
           [sum(QtyInWarehouse)::BIGINT]
    FROM stock WHERE flammable GROUP BY hazard_class, site
    UNION ALL
    (SELECT 'largest_owners', 'supplier=' || coalesce(SprOwnerSuID::VARCHAR, '(unknown)'),
            ['stock_value'], [sum("Value")]
     FROM stock GROUP BY SprOwnerSuID ORDER BY sum("Value") DESC NULLS LAST, SprOwnerSuID NULLS FIRST LIMIT 10)
    UNION ALL
    SELECT 'bins_by_warehouse', 'warehouse=' || if(length(WHID) = 1, '0' || WHID, WHID), ['bins'],
           [count(DISTINCT location_id)]
    FROM inventory_by_location GROUP BY WHID
    UNION ALL
    SELECT 'picks_by_month', 'month=' || tran_date, ['picks', 'units', 'orders'],
           [count(*), sum(tran_qty)::BIGINT, count(DISTINCT order_number)]
    FROM shipping_details GROUP BY tran_date
    UNION ALL
    SELECT 'high_danger_picks',
           'month=' || tran_date || ', warehouse=' || coalesce(string_split(Warehouse, ' - ')[1], '(unknown)') AS cell,
           ['units', 'units_of_unknown_hazard'],
           [sum(if(high_danger, tran_qty, NULL))::BIGINT, sum(if(high_danger IS NULL, tran_qty, NULL))::BIGINT]
    FROM shipping_details LEFT JOIN hazards ON sprid = item_number WHERE high_danger IS NOT FALSE GROUP BY cell
    UNION ALL
    (SELECT 'largest_orders', 'order_number=' || Ordernumber, ['largest_order_units'], [Total_hazmat]
     FROM order_hazmat_totals ORDER BY Total_hazmat DESC NULLS LAST, Ordernumber LIMIT 10)
    UNION ALL
    SELECT 'products_by_country', 'country=' || coalesce(cylongname, '(unknown)'), ['products', 'suppliers'],
           [count(DISTINCT PrSKU), count(DISTINCT SupplierID)]
    FROM supplier_details GROUP BY cylongname
)
SELECT tile, cell, unnest(measures) AS measure, unnest(figures)::DECIMAL(38, 2) AS figure FROM tiles
