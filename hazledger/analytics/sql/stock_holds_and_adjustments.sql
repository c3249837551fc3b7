-- Held stock and pending corrections per warehouse.
-- uses: quantity_on_hand
SELECT WHID, sum(QtyInWarehouse)::BIGINT AS units, sum(QtyOnHold)::BIGINT AS held_units,
       sum(QtyOnHold * Unit_Wholesale) AS held_value, held_units / units AS held_share,
       sum(QtyUnprocessedAdjustments)::BIGINT AS pending_adjustments,
       sum(QtyUnprocessedCycleCount)::BIGINT AS pending_cycle_counts,
       count(*) FILTER (QtyActualLessCycle < 0) AS negative_net_rows,
       count(*) FILTER (QtyActualLessCycle IS NULL) AS unknown_net_rows
FROM quantity_on_hand
GROUP BY WHID
