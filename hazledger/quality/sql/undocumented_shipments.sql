-- Shipped items that are declared dangerous but lack a readable UN number, hazard class or weight.
-- uses: single_picks
WITH gaps AS (
    SELECT sprid,
           count(*) FILTER (regexp_full_match(translate(un_id_number, ' -', ''), '([Uu][Nn])?[0-9]{4}')) = 0
               AS no_un_number,
           count(*) FILTER (regexp_full_match(hazard_class, '(?i)\s*(class)?\s*[1-9](\.[0-9])?\s*')) = 0
               AS no_hazard_class,
           count(*) FILTER (isfinite(haz_mat_weight) AND haz_mat_weight > 0) = 0 AS no_weight
    FROM hazmat_classification
    GROUP BY sprid
    HAVING bool_or(regexp_full_match(haz_goods, ' *[Yy]([Ee][Ss])? *'))
)
SELECT item_number, no_un_number, no_hazard_class, no_weight, count(DISTINCT order_number) AS order_count,
       sum(tran_qty)::BIGINT AS units, max(start_tran_date) AS last_pick
FROM (SELECT DISTINCT * EXCLUDE (Warehouse) FROM single_picks) JOIN gaps ON sprid = item_number
WHERE tran_qty > 0 AND (no_un_number OR no_hazard_class OR no_weight)
GROUP BY ALL
