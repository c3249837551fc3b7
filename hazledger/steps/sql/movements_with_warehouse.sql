-- Log rows per distinct label of their warehouse.
SELECT tran_log.*, wh_id || ' - ' || code_label AS Warehouse
FROM tran_log
JOIN (SELECT DISTINCT code_text, code_label FROM code_list WHERE list_name = 'warehouse') ON code_text = wh_id
