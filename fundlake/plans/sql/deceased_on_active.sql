-- People on memberships active at the latest rundate, with completeness and display name.
WITH s AS (SELECT DISTINCT membership_id, rundate, trim(memship_status) AS st FROM member_snapshot),
lt AS (SELECT max(rundate) AS r FROM s),
act AS (SELECT DISTINCT membership_id FROM s, lt WHERE s.rundate = lt.r AND s.st = 'A'),
pm AS (SELECT DISTINCT membership_id, person_id, relationship FROM person_membership WHERE trim(status_flag) = 'A')
SELECT a.membership_id, pm.person_id, pm.relationship, p.deceased_flag,
       (coalesce(length(trim(p.first_name)), 0) > 0 AND coalesce(length(trim(p.surname)), 0) > 0
        AND p.date_of_birth IS NOT NULL) AS complete,
       coalesce(trim(p.first_name), '') || ' ' || coalesce(trim(p.surname), '') AS display_name,
       (SELECT CAST(r AS DATE) + CAST((7 - dayofweek(r)) % 7 AS INTEGER) FROM lt) AS week_ending
FROM act a JOIN pm ON pm.membership_id = a.membership_id JOIN person p ON p.person_id = pm.person_id
