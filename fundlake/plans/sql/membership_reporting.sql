-- Member-month reporting rows: status, calendar, age, tenure, promotion, termination reason and counters.
WITH st AS ({{membership_status_load}}),
snap AS (SELECT DISTINCT membership_id, rundate, join_date, trim(termination_code) AS code FROM member_snapshot),
kept AS (
  SELECT population, membership_id, rundate, status FROM st
  WHERE membership_id NOT IN (SELECT membership_id FROM st WHERE population = 'overseas' AND cover_class = 'HSA')
),
x AS (
  SELECT k.*,
         (SELECT arg_max(year(join_date), s.rundate) FROM snap s WHERE s.membership_id = k.membership_id AND s.rundate <= k.rundate) AS joined,
         CASE WHEN status = 'T' THEN (SELECT max(code) FROM snap s WHERE s.membership_id = k.membership_id AND s.rundate =
           (SELECT max(b.rundate) FROM snap b WHERE b.membership_id = k.membership_id AND b.rundate < k.rundate)) END AS code
  FROM kept k
),
reasons AS (
  SELECT trim(code) AS code, name, group_name, is_flagged, row_number() OVER (PARTITION BY trim(code) ORDER BY code_id) AS rn
  FROM code_list WHERE code_set = 'TERMINATION'
),
prim AS (SELECT membership_id, min(person_id) AS person_id FROM person_membership WHERE relationship = 1 GROUP BY 1),
p AS (SELECT membership_id, unnest(promotions, recursive := true) FROM member_file),
offers AS (
  SELECT *, row_number() OVER (PARTITION BY membership_id ORDER BY status_date DESC, reference_id DESC) AS rn
  FROM p WHERE status_date < (SELECT max(rundate) + INTERVAL 1 MONTH FROM member_snapshot)
),
y AS (
  SELECT x.*, CASE WHEN r.is_flagged THEN 'S' ELSE x.status END AS s, r.name, r.group_name, o.promotion, o.promotion_group,
         year(x.rundate) - x.joined AS years,
         CAST(year(x.rundate) - year(pe.date_of_birth)
              - CASE WHEN strftime(x.rundate, '%m%d') < strftime(pe.date_of_birth, '%m%d') THEN 1 ELSE 0 END AS INTEGER) AS age
  FROM x LEFT JOIN reasons r ON r.code = x.code AND r.rn = 1
  LEFT JOIN prim ON prim.membership_id = x.membership_id LEFT JOIN person pe ON pe.person_id = prim.person_id
  LEFT JOIN offers o ON o.membership_id = x.membership_id AND o.rn = 1
)
SELECT population, membership_id, rundate, s AS status, year(rundate + INTERVAL 6 MONTH) AS fiscal_year,
       month(rundate + INTERVAL 6 MONTH) AS fiscal_month, age,
       CASE WHEN age IS NULL OR age >= 95 THEN '95+' ELSE (age // 5 * 5) || '-' || (age // 5 * 5 + 4) END AS age_band,
       CASE WHEN years < 1 THEN '<1' WHEN years < 3 THEN '1-2' WHEN years < 5 THEN '3-4' WHEN years < 8 THEN '5-7'
            WHEN years < 11 THEN '8-10' WHEN years < 16 THEN '11-15' WHEN years < 21 THEN '16-20' WHEN years >= 21 THEN '21+' END AS tenure,
       coalesce(promotion, 'No Promotion') AS promotion, promotion_group, code AS termination_code,
       name AS termination_reason, group_name AS reason_group, CAST(s IN ('A', 'J') AS INTEGER) AS active_count,
       CAST(s = 'J' AS INTEGER) AS join_count, CAST(s = 'S' AS INTEGER) AS suspended_count, CAST(s = 'T' AS INTEGER) AS terminated_count
FROM y
