-- The warehouses whose bins the location report shows by default.
SELECT printf('%02d', number) AS wh_id
FROM range(50) AS numbers(number)
WHERE number IN (2, 3, 5) OR number BETWEEN 8 AND 42 OR number IN (44, 47, 48, 49)
