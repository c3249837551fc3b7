-- The distinct versions of customer orders.
SELECT DISTINCT * EXCLUDE (type_id) FROM wms_order WHERE type_id IN (38, 414, 416, 419)
