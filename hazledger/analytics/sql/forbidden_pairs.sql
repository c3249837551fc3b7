-- The readable pairs of classes that must be kept apart, the lesser class first.
WITH sides AS (
    SELECT regexp_extract(COLUMNS('class_.'), '(?i)^\s*(?:class)?\s*([1-9](\.[0-9])?)\s*$', 1) FROM segregation_rule
)
SELECT DISTINCT least(class_a, class_b) AS lesser, greatest(class_a, class_b) AS greater
FROM sides
WHERE class_a != '' AND class_b != ''
