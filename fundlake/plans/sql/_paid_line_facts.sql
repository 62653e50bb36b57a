SELECT x.*, CAST(date_trunc('month', x.service_date) AS DATE) AS service_month,
       x.benefit * CASE WHEN x.claim_type IN ('H', 'M') AND NOT x.exempt THEN
         CASE WHEN x.age IS NULL OR x.age < 55 THEN 0 WHEN x.age < 60 THEN 0.15 WHEN x.age < 65 THEN 0.425
              WHEN x.age < 70 THEN 0.60 WHEN x.age < 75 THEN 0.70 WHEN x.age < 80 THEN 0.76
              WHEN x.age < 85 THEN 0.78 ELSE 0.82 END ELSE 0 END AS line_deficit
FROM (
  SELECT l.claim_id, l.claim_line_id, l.membership_id, l.person_id, l.claim_type, l.service_date, l.fee, l.benefit,
         l.pid AS product_id, upper(trim(cov.cover_state)) AS state,
         coalesce(pp.description LIKE '%Visitor%' OR pp.description LIKE '%Overseas%', false) AS exempt,
         CAST(year(l.service_date) - year(p.date_of_birth)
              - CASE WHEN CAST(p.date_of_birth AS DATE) + to_years(CAST(year(l.service_date) - year(p.date_of_birth) AS INTEGER))
                          > CAST(l.service_date AS DATE) THEN 1 ELSE 0 END AS INTEGER) AS age
  FROM (
    SELECT m.*, cv.v,
           CASE WHEN m.claim_type IN ('H', 'M') THEN pr.h WHEN m.claim_type = 'A' THEN pr.a
                WHEN m.claim_type = 'B' THEN m.product_id END AS pid
    FROM (
      SELECT cl.*, mo.fee, mo.benefit
      FROM ({{_claim_line_clean}}) cl
      JOIN (SELECT claim_id, claim_line_id, sum(fee) AS fee, sum(benefit) AS benefit
            FROM ({{_claim_item_clean}}) GROUP BY 1, 2) mo
        ON mo.claim_id = cl.claim_id AND mo.claim_line_id = cl.claim_line_id
      WHERE cl.claim_line_status_type = 'P'
    ) m
    LEFT JOIN (
      SELECT l2.claim_id, l2.claim_line_id, max(c.cover_version) AS v
      FROM ({{_claim_line_clean}}) l2 JOIN cover c ON c.membership_id = l2.membership_id AND c.cover_from_date <= l2.service_date
      GROUP BY 1, 2
    ) cv ON cv.claim_id = m.claim_id AND cv.claim_line_id = m.claim_line_id
    LEFT JOIN ({{_cover_products_by_version}}) pr ON pr.membership_id = m.membership_id AND pr.cover_version = cv.v
  ) l
  LEFT JOIN (SELECT DISTINCT membership_id, cover_version, cover_state FROM cover) cov
    ON cov.membership_id = l.membership_id AND cov.cover_version = l.v
  LEFT JOIN person p ON p.person_id = l.person_id
  LEFT JOIN product pp ON pp.product_id = l.pid
  WHERE l.pid IS NOT NULL
) x
