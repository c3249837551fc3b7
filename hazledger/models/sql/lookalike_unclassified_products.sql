-- Pairs of an unclassified and a classified product that share three quarters of their words, counted the plain way.
WITH worded AS (
    SELECT prsku, coalesce(prsku IN (SELECT prsku FROM hazmat_classification), false) AS classified,
           list_distinct([lower(word) FOR word IN regexp_extract_all(max(prname), '[A-Za-z0-9]+')]) AS words
    FROM product
    WHERE prsku IS NOT NULL
    GROUP BY prsku
),
uses AS (SELECT prsku, classified, len(words) AS size, unnest(words) AS word FROM worded)
SELECT one.prsku, other.prsku AS classified_sku, count(*) / (one.size + other.size - count(*)) AS similarity
FROM uses AS one JOIN uses AS other USING (word)
WHERE other.classified AND NOT one.classified
GROUP BY one.prsku, other.prsku, one.size, other.size
HAVING similarity >= 0.75
