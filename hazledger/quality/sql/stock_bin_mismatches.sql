-- Items and warehouses where stock and bins do not meet in the location report.
-- uses: item_stock, hazmat_bins, bin_warehouses
WITH binned AS (
    SELECT sprid, wh_id, count(*) AS bins
    FROM hazmat_bins
    WHERE wh_id IS NOT NULL AND location_id IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT sprid AS sprid, wh_id, CASE
               WHEN bins IS NULL THEN 'no_bin'
               WHEN WHID IS NULL THEN 'no_stock'
               WHEN wh_id NOT IN (FROM bin_warehouses) THEN 'unlisted_warehouse'
               WHEN WHID <> wh_id THEN 'unpadded_id'
           END AS finding,
           coalesce(units, 0) AS units, coalesce(bins, 0) AS bin_count
    FROM binned FULL JOIN item_stock USING (sprid, wh_id)
)
SELECT * FROM judged WHERE finding IS NOT NULL
