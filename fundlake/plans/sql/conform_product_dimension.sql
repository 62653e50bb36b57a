-- Product dimension plus product 0 for "no product".
SELECT product_id, trim(product_code) AS product_code,
       CASE trim(product_type) WHEN 'H' THEN 'Hospital' WHEN 'A' THEN 'Extras' WHEN 'B' THEN 'Ambulance' END AS type_label,
       trim(tier) AS tier, NOT (description LIKE '%Visitor%' OR description LIKE '%Overseas%') AS domestic,
       description LIKE '%Package%' AS is_package
FROM product
UNION ALL
SELECT 0, 'NONE', 'None', NULL, true, false
