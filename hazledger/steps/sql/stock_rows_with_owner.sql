-- Positive snapshot rows with their optional owner.
-- uses: positive_stock_rows, owner_accounts
SELECT *
FROM positive_stock_rows
LEFT JOIN (SELECT *, count(*) AS owner_copies FROM owner_accounts GROUP BY ALL) USING (ownerid)
