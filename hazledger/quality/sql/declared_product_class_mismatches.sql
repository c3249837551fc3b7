-- Products that a supplier declared under a product class which the catalog does not give them.
WITH listed AS (SELECT prsku, unnest(clids) AS clid FROM product)
SELECT prsku, clid, supplierid, count(*) AS declarations, max(loaded_at) AS last_declared
FROM hazmat_classification
ANTI JOIN listed USING (prsku, clid)
WHERE clid IS NOT NULL AND prsku IN (SELECT prsku FROM product)
GROUP BY ALL
