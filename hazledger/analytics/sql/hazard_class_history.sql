-- Periods in which the greatest class declared so far does not change.
WITH moments AS (
    SELECT DISTINCT sprid, loaded_at, max(hazard_class) OVER (PARTITION BY sprid ORDER BY loaded_at) AS so_far
    FROM hazmat_classification
    WHERE sprid IS NOT NULL AND loaded_at IS NOT NULL
),
changes AS (
    SELECT *
    FROM moments
    WINDOW in_time AS (PARTITION BY sprid ORDER BY loaded_at)
    QUALIFY row_number() OVER in_time = 1 OR so_far IS DISTINCT FROM lag(so_far) OVER in_time
)
SELECT sprid, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY sprid ORDER BY loaded_at) AS valid_to,
       so_far AS hazard_class
FROM changes
