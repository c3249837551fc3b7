-- Shipping rows with the store order number as an integer, where it is a sign and digits only.
-- uses: shipping_details
SELECT try_cast(regexp_extract(store_order_number, '^[\x00-\x20\x7f]*([+-]?[0-9]+)[\x00-\x20\x7f]*$', 1) AS BIGINT)
           AS Store_order_num_int,
       *
FROM shipping_details
