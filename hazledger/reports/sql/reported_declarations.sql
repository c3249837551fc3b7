-- Hazard declarations, with their attributes under the names that the reports use.
SELECT sprid, prsku, clid, clinternalref, prname, supplierid, suname,
       haz_goods AS Hazmat_Goods, un_id_number AS UN_ID_NUMBERm,
       battery_or_battery_included AS Battery_included, hazard_class AS Hazard_Classm,
       packing_group AS Packing_Groupm, haz_mat_weight AS Haz_Mat_Weightm,
       lithium_battery AS Lithium_Batterym, battery_comp AS Battery_Compm,
       weight_cells_batts AS Weight_Cells_Battsm, battery_shipment AS Battery_Shipmentm
FROM hazmat_classification
