-- Extras members at each year end (January rundates and the latest rundate) and their
-- distinct paid extras visit days in that calendar year.
WITH s AS (
  SELECT DISTINCT membership_id, rundate, trim(memship_status) AS st, trim(cover_type) AS cover_type,
         extras_product_id
  FROM member_snapshot
),
ends AS (
  SELECT *, year(CAST(rundate AS DATE) - INTERVAL 1 DAY) AS yr FROM s
  WHERE st = 'A' AND coalesce(extras_product_id, 0) <> 0
    AND (month(rundate) = 1 OR rundate = (SELECT max(rundate) FROM s))
),
m AS (
  SELECT DISTINCT e.yr, e.rundate, e.membership_id, pm.person_id, pm.relationship, e.cover_type,
         e.extras_product_id
  FROM ends e JOIN person_membership pm ON pm.membership_id = e.membership_id
  WHERE pm.termination_date IS NULL OR pm.termination_date > e.rundate
),
v AS (
  SELECT membership_id, person_id, year(d) AS yr, count(*) AS visits
  FROM (SELECT DISTINCT membership_id, person_id, CAST(service_date AS DATE) AS d
        FROM claim_line WHERE trim(claim_line_status_type) = 'P' AND trim(claim_type) = 'A')
  GROUP BY 1, 2, 3
)
SELECT m.yr AS year, CAST(m.rundate AS DATE) AS rundate, m.membership_id, m.person_id, m.relationship,
       m.cover_type, m.extras_product_id, coalesce(v.visits, 0) AS visits
FROM m LEFT JOIN v ON v.membership_id = m.membership_id AND v.person_id IS NOT DISTINCT FROM m.person_id
                  AND v.yr = m.yr
