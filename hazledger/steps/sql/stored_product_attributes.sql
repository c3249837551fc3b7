-- The stored table holds the merged product attributes.
-- uses: product_attributes
SELECT * FROM product_attributes
