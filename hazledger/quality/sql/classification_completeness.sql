-- Products that lack an essential attribute, per declaring supplier.
WITH gaps AS (
    SELECT supplierid, prsku, count(*) FILTER (regexp_matches(un_id_number, '[^ ]')) = 0 AS no_number,
           count(*) FILTER (regexp_matches(hazard_class, '[^ ]')) = 0 AS no_class,
           count(*) FILTER (regexp_matches(packing_group, '[^ ]')) = 0 AS no_group,
           count(*) FILTER (isfinite(haz_mat_weight) AND haz_mat_weight > 0) = 0 AS unweighed
    FROM hazmat_classification
    WHERE prsku IS NOT NULL
    GROUP BY supplierid, prsku
)
SELECT supplierid, count(*) AS product_count, count(*) FILTER (no_number) AS no_un_number,
       count(*) FILTER (no_class) AS no_hazard_class, count(*) FILTER (no_group) AS no_packing_group,
       count(*) FILTER (unweighed) AS no_weight,
       avg((NOT (no_number OR no_class OR no_group OR unweighed))::INTEGER) AS complete_share
FROM gaps
GROUP BY supplierid
