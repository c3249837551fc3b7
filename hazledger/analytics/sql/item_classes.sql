-- Every readable class that an item is declared under, and the whole class of each division.
WITH declared AS (
    SELECT sprid, regexp_extract(hazard_class, '(?i)^\s*(?:class)?\s*([1-9](\.[0-9])?)\s*$', 1) AS name
    FROM hazmat_classification
)
SELECT DISTINCT sprid, unnest([name, name[1]]) AS hazard_class FROM declared WHERE name != ''
