-- A feed that has caught up holds the shipping report.
-- uses: shipping_details
SELECT * FROM shipping_details
