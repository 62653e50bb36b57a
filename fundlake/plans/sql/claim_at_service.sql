-- Claim lines with the cover version in force on the service date, its products and claimant age.
WITH cl AS ({{_claim_line_clean}}),
cv AS (
  SELECT cl.claim_id, cl.claim_line_id, max(c.cover_version) AS v
  FROM cl JOIN cover c ON c.membership_id = cl.membership_id AND c.cover_from_date <= cl.service_date
  GROUP BY 1, 2
),
cov AS (SELECT DISTINCT membership_id, cover_version, trim(cover_type) AS cover_type, trim(cover_state) AS cover_state FROM cover),
pr AS ({{_cover_products_by_version}})
SELECT cl.claim_id, cl.claim_line_id, cl.membership_id, cl.person_id, cl.service_date, cv.v AS cover_version,
       cov.cover_type, cov.cover_state, pr.h AS hospital_product_id, pr.a AS extras_product_id,
       pr.b AS ambulance_product_id,
       CAST(year(cl.service_date) - year(p.date_of_birth)
            - CASE WHEN CAST(p.date_of_birth AS DATE) + to_years(CAST(year(cl.service_date) - year(p.date_of_birth) AS INTEGER))
                        > CAST(cl.service_date AS DATE) THEN 1 ELSE 0 END AS INTEGER) AS age_at_service
FROM cl
JOIN cv ON cv.claim_id = cl.claim_id AND cv.claim_line_id = cl.claim_line_id
JOIN cov ON cov.membership_id = cl.membership_id AND cov.cover_version = cv.v
LEFT JOIN pr ON pr.membership_id = cl.membership_id AND pr.cover_version = cv.v
JOIN person p ON p.person_id = cl.person_id
