-- The greatest value of each attribute per item.
SELECT sprid, max(COLUMNS(* EXCLUDE (sprid, prsku, clid, clinternalref, prname, supplierid, suname, loaded_at)))
FROM hazmat_classification
WHERE sprid IS NOT NULL
GROUP BY sprid
