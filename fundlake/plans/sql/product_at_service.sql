-- The extras product held on each line's service date; if several, those described as Extras.
WITH cl AS ({{_claim_line_clean}}),
cv AS (
  SELECT cl.claim_id, cl.claim_line_id, cl.membership_id, max(c.cover_version) AS v
  FROM cl JOIN cover c ON c.membership_id = cl.membership_id AND c.cover_from_date <= cl.service_date
  GROUP BY 1, 2, 3
),
vp AS (
  SELECT cp.membership_id, cp.cover_version, cp.product_id, trim(p.product_code) AS product_code, p.description,
         count(*) OVER (PARTITION BY cp.membership_id, cp.cover_version) AS n
  FROM (SELECT DISTINCT * FROM cover_product) cp JOIN product p ON p.product_id = cp.product_id
  WHERE trim(p.product_type) = 'A'
)
SELECT DISTINCT cv.claim_id, cv.claim_line_id, vp.product_id, vp.product_code
FROM cv JOIN vp ON vp.membership_id = cv.membership_id AND vp.cover_version = cv.v
WHERE vp.n = 1 OR vp.description LIKE '%Extras%'
