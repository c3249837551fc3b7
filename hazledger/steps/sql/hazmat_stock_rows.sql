-- Positive snapshot rows of declared items.
-- uses: positive_stock_rows
SELECT * FROM positive_stock_rows SEMI JOIN hazmat_classification USING (sprid)
