-- Rows of the last snapshot date in each calendar month.
WITH s AS (SELECT DISTINCT rundate, membership_id, trim(memship_status) AS memship_status FROM member_snapshot),
l AS (SELECT CAST(date_trunc('month', rundate) AS DATE) AS snapshot_month, max(rundate) AS rundate FROM s GROUP BY 1)
SELECT l.snapshot_month, s.rundate, s.membership_id, s.memship_status FROM s JOIN l ON l.rundate = s.rundate
