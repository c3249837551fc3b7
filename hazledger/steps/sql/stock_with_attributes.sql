-- Stock rows per group of product attributes.
-- uses: quantity_on_hand, product_attributes
SELECT * FROM quantity_on_hand JOIN product_attributes USING (SprID)
