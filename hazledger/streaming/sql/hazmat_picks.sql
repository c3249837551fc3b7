-- Each pick of a hazmat item once, if its warehouse and time are known.
-- uses: movements, item_attributes
SELECT movements.*, hazard_class
FROM movements JOIN item_attributes ON sprid = item_number
WHERE tran_type = '301' AND wh_id IS NOT NULL AND start_tran_date IS NOT NULL
