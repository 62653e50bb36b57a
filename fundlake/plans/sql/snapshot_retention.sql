-- Rows of the five most recent snapshot dates.
WITH s AS (SELECT DISTINCT membership_id, rundate, trim(memship_status) AS memship_status FROM member_snapshot),
d AS (SELECT DISTINCT rundate FROM s ORDER BY rundate DESC LIMIT 5)
SELECT * FROM s WHERE rundate IN (SELECT rundate FROM d)
