-- Each supplier's parent: the smallest other supplier that its rows name.
SELECT child.suid, min(parent.suid) AS parent_suid
FROM catalog_supplier AS child
LEFT JOIN catalog_supplier AS parent ON parent.suid = child.suparentsuid AND parent.suid <> child.suid
WHERE child.suid IS NOT NULL
GROUP BY child.suid
