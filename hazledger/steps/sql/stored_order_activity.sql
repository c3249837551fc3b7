-- The stored table holds each order's activity.
-- uses: order_activity
SELECT * FROM order_activity
