-- Repeated and conflicting keys per table. A key is null if any part of it is.
WITH keyed(table_name, key_text, content) AS (
    SELECT 'stock_product', sprid::VARCHAR, to_json(t) FROM stock_product AS t
    UNION ALL SELECT 'catalog_supplier', sprownerid::VARCHAR, to_json(t) FROM catalog_supplier AS t
    UNION ALL SELECT 'supplier_stock_product', sprid || '/' || sprsuid, to_json(t) FROM supplier_stock_product AS t
    UNION ALL SELECT 'bin_location', hex(wh_id) || '/' || location_id, to_json(t) FROM bin_location AS t
    UNION ALL SELECT 'wms_order', order_number, to_json(t) FROM wms_order AS t
    UNION ALL SELECT 'product', prsku, to_json(t) FROM product AS t
    UNION ALL SELECT 'supplier_part', supplierid || '/' || prsku, to_json(t) FROM supplier_part AS t
    UNION ALL SELECT 'tran_log', tran_log_id::VARCHAR, to_json(t) FROM (SELECT * EXCLUDE (loaded_at) FROM tran_log) AS t
),
counted AS (
    SELECT table_name, key_text, count(*) AS copies, count(DISTINCT content) AS versions FROM keyed GROUP BY ALL
)
SELECT table_name, coalesce(sum(copies) FILTER (key_text IS NULL), 0)::BIGINT AS null_key_rows,
       count(key_text) AS key_count, count(key_text) FILTER (copies > 1) AS repeated_keys,
       count(key_text) FILTER (versions > 1) AS conflicting_keys,
       coalesce(max(copies) FILTER (key_text IS NOT NULL), 0) AS max_rows_per_key
FROM unnest(['stock_product', 'catalog_supplier', 'supplier_stock_product', 'bin_location', 'wms_order', 'product',
             'supplier_part', 'tran_log']) AS judged(table_name)
LEFT JOIN counted USING (table_name)
GROUP BY table_name
