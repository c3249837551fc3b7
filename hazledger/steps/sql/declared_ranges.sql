-- The least and greatest value of each attribute per item.
SELECT sprid,
       min(haz_goods) AS min_haz_goods, max(haz_goods) AS max_haz_goods,
       min(un_id_number) AS min_un_id_number, max(un_id_number) AS max_un_id_number,
       min(battery_or_battery_included) AS min_battery_or_battery_included,
       max(battery_or_battery_included) AS max_battery_or_battery_included,
       min(hazard_class) AS min_hazard_class, max(hazard_class) AS max_hazard_class,
       min(packing_group) AS min_packing_group, max(packing_group) AS max_packing_group,
       min(haz_mat_weight) AS min_haz_mat_weight, max(haz_mat_weight) AS max_haz_mat_weight,
       min(lithium_battery) AS min_lithium_battery, max(lithium_battery) AS max_lithium_battery,
       min(battery_comp) AS min_battery_comp, max(battery_comp) AS max_battery_comp,
       min(weight_cells_batts) AS min_weight_cells_batts, max(weight_cells_batts) AS max_weight_cells_batts,
       min(battery_shipment) AS min_battery_shipment, max(battery_shipment) AS max_battery_shipment
FROM hazmat_classification
GROUP BY sprid
