-- Spellings of UN numbers, their repair and their use.
WITH spelled AS (
    SELECT sprid, un_id_number, un_id_number = max(un_id_number) OVER (PARTITION BY sprid) AS wins,
           'UN' || nullif(regexp_extract(translate(un_id_number, ' -', ''), '^([Uu][Nn])?([0-9]{4})$', 2), '')
               AS normalized
    FROM hazmat_classification
    WHERE un_id_number IS NOT NULL
)
SELECT un_id_number, normalized,
       CASE normalized = un_id_number WHEN true THEN 'valid' WHEN false THEN 'repairable' ELSE 'invalid' END AS verdict,
       count(*) AS row_count, count(DISTINCT sprid) AS item_count, count(DISTINCT sprid) FILTER (wins) AS winning_items
FROM spelled
GROUP BY un_id_number, normalized
