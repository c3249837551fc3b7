-- Attributes whose greatest text is milder than their most severe value.
WITH cells AS (
    UNPIVOT hazmat_classification ON haz_goods, battery_or_battery_included, lithium_battery, packing_group
    INTO NAME attribute VALUE declared
),
graded AS (
    SELECT sprid, attribute, declared, CASE
        WHEN attribute <> 'packing_group' THEN (declared SIMILAR TO ' *[Yy]([Ee][Ss])? *')::INTEGER
        WHEN declared SIMILAR TO ' *[Ii]{1,3} *' THEN 4 - length(trim(declared))
        WHEN declared SIMILAR TO ' *[1-3] *' THEN 4 - declared::INTEGER
        ELSE 0
    END AS severity
    FROM cells
)
SELECT sprid, attribute, max(declared) AS reported, last(declared ORDER BY severity, declared) AS severe
FROM graded
WHERE sprid IS NOT NULL
GROUP BY sprid, attribute
HAVING max(severity) > arg_max(severity, declared)
