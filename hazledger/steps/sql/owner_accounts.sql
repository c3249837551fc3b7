-- The supplier behind each owner account.
SELECT sprownerid AS ownerid, suid AS SprOwnerSuID, suname AS SuName FROM catalog_supplier
