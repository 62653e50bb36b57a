-- Active at the latest rundate, absent 12 months earlier; cover in force and its products.
WITH s AS (SELECT DISTINCT membership_id, rundate, trim(memship_status) AS st, join_date FROM member_snapshot),
lt AS (SELECT max(rundate) AS latest FROM s),
cur AS (SELECT s.* FROM s, lt WHERE s.rundate = lt.latest AND s.st = 'A'),
fresh AS (
  SELECT * FROM cur WHERE NOT EXISTS (
    SELECT 1 FROM s b, lt WHERE b.membership_id = cur.membership_id AND b.rundate = lt.latest - INTERVAL 12 MONTH)
),
cv AS (
  SELECT f.membership_id, max(c.cover_version) AS cover_version
  FROM fresh f JOIN cover c ON c.membership_id = f.membership_id AND c.cover_from_date <= f.rundate GROUP BY 1
),
pr AS (
  SELECT cp.membership_id, cp.cover_version,
         max(CASE WHEN trim(p.product_type) = 'H' THEN cp.product_id END) AS h,
         max(CASE WHEN trim(p.product_type) = 'A' THEN cp.product_id END) AS a,
         max(CASE WHEN trim(p.product_type) = 'B' THEN cp.product_id END) AS b
  FROM cover_product cp LEFT JOIN product p ON p.product_id = cp.product_id GROUP BY 1, 2
)
SELECT f.membership_id, f.join_date, cv.cover_version, pr.h AS hospital_product_id,
       pr.a AS extras_product_id, pr.b AS ambulance_product_id
FROM fresh f LEFT JOIN cv ON cv.membership_id = f.membership_id
LEFT JOIN pr ON pr.membership_id = f.membership_id AND pr.cover_version = cv.cover_version
