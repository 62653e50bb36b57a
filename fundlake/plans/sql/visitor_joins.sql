-- Primary applicants of non-terminated memberships whose cover at joining holds a visitor hospital product.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY membership_id ORDER BY rundate DESC) AS rn FROM member_snapshot)
  WHERE rn = 1 AND trim(memship_status) <> 'T'
),
joined AS (
  SELECT l.membership_id, max(c.cover_version) AS cover_version
  FROM latest l JOIN cover c ON c.membership_id = l.membership_id AND c.cover_from_date <= l.join_date GROUP BY 1
),
held AS (
  SELECT j.membership_id, max(p.product_id) FILTER (trim(p.product_type) = 'H' AND trim(p.tier) = 'Visitor') AS h,
         max(p.product_id) FILTER (trim(p.product_type) = 'A') AS a
  FROM joined j JOIN cover_product cp USING (membership_id, cover_version) JOIN product p USING (product_id) GROUP BY 1
),
applicant AS (SELECT membership_id, min(person_id) AS person_id FROM person_membership WHERE relationship = 1 GROUP BY 1)
SELECT l.membership_id, ap.person_id, l.join_date, last_day(l.join_date) AS join_month_end,
       trim(l.memship_status) AS memship_status, ph.description AS hospital_cover, coalesce(px.description, '') AS extras_cover,
       trim(l.sales_channel_description) AS sales_channel, trim(l.cover_state) AS cover_state, pe.gender,
       year(l.join_date) - year(pe.date_of_birth) AS age, m.visa.visa_type AS visa_type,
       m.visa.visa_start_date AS visa_start_date, m.visa.visa_end_date AS visa_end_date, m.visa.country_name AS country_name
FROM latest l JOIN held h USING (membership_id) JOIN applicant ap USING (membership_id)
JOIN product ph ON ph.product_id = h.h LEFT JOIN product px ON px.product_id = h.a
LEFT JOIN person pe ON pe.person_id = ap.person_id LEFT JOIN member_file m ON m.membership_id = l.membership_id
