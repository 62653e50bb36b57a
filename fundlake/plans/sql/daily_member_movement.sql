-- Joins, rejoins and terminations between the two latest snapshot dates.
WITH s AS (SELECT DISTINCT membership_id, rundate, trim(memship_status) AS st FROM member_snapshot),
d AS (SELECT DISTINCT rundate FROM s ORDER BY rundate DESC LIMIT 2),
curr AS (SELECT max(rundate) AS r FROM d),
prev AS (SELECT min(rundate) AS r FROM d),
a AS (SELECT membership_id, st AS p FROM s WHERE rundate = (SELECT r FROM prev)),
b AS (SELECT membership_id, st AS c FROM s WHERE rundate = (SELECT r FROM curr)),
t AS (SELECT coalesce(a.membership_id, b.membership_id) AS membership_id, a.p, b.c FROM a FULL JOIN b ON a.membership_id = b.membership_id),
mv AS (
  SELECT DISTINCT membership_id,
         CASE WHEN (p IS NULL OR p = 'P') AND c = 'A' THEN 'Join'
              WHEN p = 'T' AND c = 'A' THEN 'Rejoin'
              WHEN p = 'A' AND c = 'T' THEN 'Termination' END AS movement
  FROM t
),
cv AS (
  SELECT m.membership_id, max(c.cover_version) AS v
  FROM mv m JOIN cover c ON c.membership_id = m.membership_id AND c.cover_from_date <= (SELECT r FROM curr)
  WHERE m.movement IS NOT NULL AND m.membership_id < 1000000
  GROUP BY 1
),
pr AS (
  SELECT cp.membership_id, cp.cover_version,
         string_agg(DISTINCT trim(p.product_code), ', ' ORDER BY trim(p.product_code)) AS products
  FROM cover_product cp JOIN product p ON p.product_id = cp.product_id
  WHERE trim(p.product_type) IN ('H', 'A') AND NOT (p.description LIKE '%Visitor%' OR p.description LIKE '%Overseas%')
  GROUP BY 1, 2
)
SELECT (SELECT r FROM curr) AS run_date, mv.membership_id, mv.movement, pr.products
FROM mv JOIN cv ON cv.membership_id = mv.membership_id
JOIN pr ON pr.membership_id = cv.membership_id AND pr.cover_version = cv.v
WHERE mv.movement IS NOT NULL
