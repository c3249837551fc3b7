-- Uses of a UN number that disagree with the class of more than half of its uses.
WITH uses AS (
    SELECT DISTINCT sprid,
           'UN' || regexp_extract(translate(un_id_number, ' -', ''), '^([Uu][Nn])?([0-9]{4})$', 2) AS un_number,
           regexp_extract(hazard_class, '^\s*(?i:class)?\s*([1-9](\.[0-9])?)\s*$', 1) AS declared_class
    FROM hazmat_classification
    WHERE sprid IS NOT NULL AND un_number <> 'UN' AND declared_class <> ''
),
usual AS (
    SELECT un_number, declared_class AS usual_class, count(*) / sum(count(*)) OVER (PARTITION BY un_number) AS agreement
    FROM uses
    GROUP BY un_number, declared_class
)
SELECT * FROM uses JOIN usual USING (un_number) WHERE agreement > 0.5 AND declared_class <> usual_class
