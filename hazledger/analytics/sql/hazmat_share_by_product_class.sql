-- The declared share of each class's live products.
-- uses: supplier_catalog
WITH live AS (
    SELECT *, PrSKU IN (SELECT prsku FROM hazmat_classification) AS declared
    FROM supplier_catalog
    WHERE prstatusname = 'Live Product' AND PrSKU IS NOT NULL
)
SELECT clid, max(ClInternalRef) AS class_name, count(DISTINCT PrSKU) AS product_count,
       count(DISTINCT PrSKU) FILTER (declared) AS hazmat_products, hazmat_products / product_count AS hazmat_share
FROM live
GROUP BY clid
