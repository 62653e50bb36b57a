-- Annual premium of memberships active at the latest rundate from the fees in force for their products.
WITH s AS (SELECT DISTINCT membership_id, rundate, trim(memship_status) AS st FROM member_snapshot),
lt AS (SELECT max(rundate) AS r FROM s),
act AS (SELECT DISTINCT s.membership_id, s.rundate FROM s, lt WHERE s.rundate = lt.r AND s.st = 'A'),
cv AS (
  SELECT a.membership_id, max(c.cover_version) AS v
  FROM act a JOIN cover c ON c.membership_id = a.membership_id AND c.cover_from_date <= a.rundate GROUP BY 1
),
cov AS (SELECT DISTINCT membership_id, cover_version, trim(cover_state) AS cs, trim(cover_type) AS ct FROM cover),
held AS (
  SELECT a.membership_id, a.rundate, cov.cs, cov.ct, cp.product_id, trim(p.product_type) AS pt
  FROM act a
  JOIN cv ON cv.membership_id = a.membership_id
  JOIN cov ON cov.membership_id = a.membership_id AND cov.cover_version = cv.v
  JOIN (SELECT DISTINCT * FROM cover_product) cp ON cp.membership_id = a.membership_id AND cp.cover_version = cv.v
  LEFT JOIN product p ON p.product_id = cp.product_id
),
f AS ({{_product_fee_clean}}),
fv AS (
  SELECT h.membership_id, h.product_id, h.pt, max(f.v) AS v
  FROM held h JOIN f ON f.product_id = h.product_id AND f.cs = h.cs AND f.ct = h.ct AND f.fee_from_date <= h.rundate
  GROUP BY 1, 2, 3
),
fa AS (
  SELECT h.membership_id, h.pt, max(f.amt) AS amt
  FROM held h JOIN fv ON fv.membership_id = h.membership_id AND fv.product_id = h.product_id
  JOIN f ON f.product_id = h.product_id AND f.cs = h.cs AND f.ct = h.ct AND f.v = fv.v AND f.fee_from_date <= h.rundate
  GROUP BY 1, 2
),
w AS (
  SELECT a.membership_id,
         max(CASE WHEN fa.pt = 'H' THEN fa.amt END) AS hospital_weekly,
         max(CASE WHEN fa.pt = 'A' THEN fa.amt END) AS extras_weekly,
         max(CASE WHEN fa.pt = 'B' THEN fa.amt END) AS ambulance_weekly
  FROM act a LEFT JOIN fa ON fa.membership_id = a.membership_id GROUP BY 1
)
SELECT membership_id, hospital_weekly, extras_weekly, ambulance_weekly,
       CAST(52 * (coalesce(hospital_weekly, 0) + coalesce(extras_weekly, 0) + coalesce(ambulance_weekly, 0)) AS DECIMAL(21, 4)) AS annual_premium
FROM w
