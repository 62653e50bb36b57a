-- Paid lines of the six fiscal years to June 2024 with all but their channel, which is a job of its own.
WITH cl AS (SELECT * FROM ({{_claim_line_clean}}) WHERE claim_line_status_type = 'P' AND status_date > TIMESTAMP '2018-07-01'),
ci AS ({{_claim_item_clean}}),
item AS (SELECT * FROM ci QUALIFY row_number() OVER (PARTITION BY claim_id, claim_line_id ORDER BY item_kind DESC) = 1),
cv AS (
  SELECT cl.claim_id, cl.claim_line_id, max(c.cover_version) AS v
  FROM cl JOIN cover c ON c.membership_id = cl.membership_id AND c.cover_from_date <= cl.service_date GROUP BY 1, 2
),
pr AS ({{_cover_products_by_version}}),
codes AS (SELECT *, trim(code) AS k FROM code_list
          QUALIFY row_number() OVER (PARTITION BY code_set, CASE WHEN code_set = 'FEE' THEN group_name END, trim(code)
                                     ORDER BY rank DESC NULLS LAST, code_id) = 1),
joined AS (SELECT DISTINCT membership_id, join_date FROM member_snapshot
           QUALIFY row_number() OVER (PARTITION BY membership_id ORDER BY rundate DESC) = 1),
offers AS (SELECT membership_id, unnest(promotions) AS o FROM member_file),
promo AS (SELECT membership_id, o.promotion AS promotion FROM offers WHERE CAST(o.status_date AS DATE) <= DATE '2024-06-30'
          QUALIFY row_number() OVER (PARTITION BY membership_id ORDER BY o.status_date DESC, o.reference_id DESC) = 1),
x AS (
  SELECT cl.*, item.item_number, item.service_type AS item_class, item.fee, item.benefit, trim(hp.tier) AS hospital_group,
         trim(xp.tier) AS extras_group, CAST(p.date_of_birth AS DATE) AS born, CAST(j.join_date AS DATE) AS joined,
         CAST(cl.service_date AS DATE) AS served, CAST(cl.status_date AS DATE) AS decided, promo.promotion
  FROM cl
  LEFT JOIN item ON item.claim_id = cl.claim_id AND item.claim_line_id = cl.claim_line_id
  LEFT JOIN cv ON cv.claim_id = cl.claim_id AND cv.claim_line_id = cl.claim_line_id
  LEFT JOIN pr ON pr.membership_id = cl.membership_id AND pr.cover_version = cv.v
  LEFT JOIN product hp ON hp.product_id = pr.h
  LEFT JOIN product xp ON xp.product_id = pr.a
  LEFT JOIN person p ON p.person_id = cl.person_id
  LEFT JOIN joined j ON j.membership_id = cl.membership_id
  LEFT JOIN promo ON promo.membership_id = cl.membership_id
),
years AS (
  SELECT *, CAST(year(served) - year(born) - CASE WHEN born + to_years(CAST(year(served) - year(born) AS INTEGER)) > served THEN 1 ELSE 0 END AS INTEGER) AS age,
         CAST(year(decided) - year(joined) - CASE WHEN joined + to_years(CAST(year(decided) - year(joined) AS INTEGER)) > decided THEN 1 ELSE 0 END AS INTEGER) AS tenure_years
  FROM x
)
SELECT y.claim_id, y.claim_line_id, y.membership_id, y.person_id, y.claim_type, y.service_date, y.status_date, y.item_number, y.item_class,
       y.fee, y.benefit, y.hospital_group, y.extras_group, y.age,
       CASE WHEN age < 18 THEN '0-17' WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59'
            WHEN age < 75 THEN '60-74' WHEN age >= 75 THEN '75+' END AS age_cohort,
       y.tenure_years,
       CASE WHEN tenure_years < 1 THEN 'under 1' WHEN tenure_years < 3 THEN '1-2' WHEN tenure_years < 5 THEN '3-4'
            WHEN tenure_years < 10 THEN '5-9' WHEN tenure_years < 20 THEN '10-19' WHEN tenure_years >= 20 THEN '20+' END AS tenure_cohort,
       v.name AS provider_name, a.name AS agreement, f.amount AS schedule_fee, y.promotion
FROM years y
LEFT JOIN codes v ON v.code_set = 'PROVIDER' AND v.k = y.provider_number_id
LEFT JOIN codes a ON a.code_set = 'AGREEMENT' AND a.k = y.provider_number_id
LEFT JOIN codes f ON f.code_set = 'FEE' AND f.k = y.item_number AND f.group_name = y.item_class
