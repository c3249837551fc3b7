-- The value of stock that is present but not for sale.
-- uses: quantity_on_hand
SELECT SprID, SprPrSKU, WHID, WH_Name, Unit_Wholesale, SprOwnerSuID, SuName,
       ("Value" - Available_Value)::DECIMAL(33, 2) AS unavailable_value
FROM quantity_on_hand
