-- Active members at the latest rundate banded by days past their paid-to date.
WITH s AS (SELECT DISTINCT membership_id, rundate, trim(memship_status) AS st, date_paidto, member_arrears FROM member_snapshot),
lt AS (SELECT max(rundate) AS r FROM s),
a AS (SELECT s.*, CAST(CAST(lt.r AS DATE) - CAST(s.date_paidto AS DATE) AS INTEGER) AS days FROM s, lt WHERE s.rundate = lt.r AND s.st = 'A'),
prim AS (SELECT membership_id, min(person_id) AS pid FROM person_membership WHERE relationship = 1 GROUP BY 1)
SELECT a.membership_id, a.date_paidto, a.days AS days_overdue,
       CASE WHEN a.days IS NULL OR a.days <= 0 THEN 'None' WHEN a.days <= 14 THEN '1-14' WHEN a.days <= 29 THEN '15-29'
            WHEN a.days <= 44 THEN '30-44' WHEN a.days <= 57 THEN '45-57' ELSE '58+' END AS band,
       a.member_arrears, substr(trim(p.first_name), 1, 1) || '. ' || trim(p.surname) AS primary_name
FROM a LEFT JOIN prim ON prim.membership_id = a.membership_id LEFT JOIN person p ON p.person_id = prim.pid
