-- Quantity sums with the two net quantities.
-- uses: owned_stock
SELECT *, QtyInWarehouse - QtyUnprocessedAdjustments AS QtyActual,
       QtyActual - QtyUnprocessedCycleCount AS QtyActualLessCycle
FROM owned_stock
