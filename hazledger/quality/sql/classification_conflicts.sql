-- Attributes with several values among an item's declarations.
WITH texts AS (
    UNPIVOT hazmat_classification
    ON haz_goods, un_id_number, battery_or_battery_included, hazard_class, packing_group, lithium_battery,
       battery_comp, battery_shipment
    INTO NAME attribute VALUE declared
),
numbers AS (UNPIVOT hazmat_classification ON haz_mat_weight, weight_cells_batts INTO NAME attribute VALUE declared),
ranges AS (
    SELECT sprid, attribute, count(DISTINCT declared) AS value_count,
           min(declared) AS min_text, max(declared) AS max_text
    FROM texts GROUP BY ALL
    UNION ALL BY NAME
    SELECT sprid, attribute, count(DISTINCT declared) AS value_count,
           min(declared) AS min_number, max(declared) AS max_number
    FROM numbers GROUP BY ALL
)
SELECT * FROM ranges WHERE sprid IS NOT NULL AND value_count > 1
