-- The greatest value of each attribute per item, product, class and name.
-- uses: reported_declarations
SELECT sprid AS SprID, prsku, clid, clinternalref AS ClInternalRef, prname,
       max(COLUMNS(* EXCLUDE (sprid, prsku, clid, clinternalref, prname, supplierid, suname)))
FROM reported_declarations
GROUP BY ALL
