-- Stock summed over every supplier that reaches a company by parent links.
-- uses: supplier_parents, quantity_on_hand
WITH RECURSIVE family(suid, member) AS (
    SELECT suid, suid FROM supplier_parents
    UNION
    SELECT family.suid, child.suid FROM family JOIN supplier_parents AS child ON parent_suid = member
)
SELECT suid, count(DISTINCT member) AS family_size,
       coalesce(sum(QtyInWarehouse) FILTER (member = suid), 0)::BIGINT AS own_units,
       coalesce(sum(QtyInWarehouse), 0)::BIGINT AS family_units, coalesce(sum("Value"), 0) AS family_value
FROM family LEFT JOIN quantity_on_hand ON SprOwnerSuID = member
GROUP BY suid
