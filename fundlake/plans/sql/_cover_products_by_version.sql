SELECT cp.membership_id, cp.cover_version,
       max(CASE WHEN trim(p.product_type) = 'H' THEN cp.product_id END) AS h,
       max(CASE WHEN trim(p.product_type) = 'A' THEN cp.product_id END) AS a,
       max(CASE WHEN trim(p.product_type) = 'B' THEN cp.product_id END) AS b
FROM (SELECT DISTINCT * FROM cover_product) cp LEFT JOIN product p ON p.product_id = cp.product_id
GROUP BY 1, 2
