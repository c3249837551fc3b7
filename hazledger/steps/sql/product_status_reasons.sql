-- Each product row's status reason.
WITH labels AS (SELECT DISTINCT list_name, code_id, code_label FROM code_list)
SELECT prsku, prstatus, coalesce(scan_sell.code_label, discontinued.code_label) AS Status_Reason
FROM product
LEFT JOIN labels AS scan_sell ON scan_sell.list_name = 'scan_sell_reason' AND scan_sell.code_id = pracsid
LEFT JOIN labels AS discontinued ON discontinued.list_name = 'discontinued_reason' AND discontinued.code_id = prdrid
