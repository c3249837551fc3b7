-- Walk down from the top companies; a supplier that is never reached hangs on a loop.
-- uses: supplier_parents
WITH RECURSIVE below(suid, root_suid, depth) AS (
    SELECT suid, suid, 0 FROM supplier_parents WHERE parent_suid IS NULL
    UNION ALL
    SELECT child.suid, root_suid, depth + 1 FROM below JOIN supplier_parents AS child ON parent_suid = below.suid
)
SELECT suid, parent_suid, root_suid, depth, root_suid IS NULL AS looped
FROM supplier_parents LEFT JOIN below USING (suid)
