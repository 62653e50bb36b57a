-- Latest prior insurer(s) for memberships whose latest status is A or T.
WITH s AS (SELECT DISTINCT membership_id, rundate, trim(memship_status) AS st, previous_fund_id FROM member_snapshot),
l AS (
  SELECT membership_id, arg_max(st, rundate) AS st,
         max(rundate) FILTER (WHERE previous_fund_id IS NOT NULL) AS fd
  FROM s GROUP BY 1
)
SELECT DISTINCT l.membership_id, s.previous_fund_id, coalesce(s.previous_fund_id IN (0, 2), true) AS new_to_insurance
FROM l LEFT JOIN s ON s.membership_id = l.membership_id AND s.rundate = l.fd AND s.previous_fund_id IS NOT NULL
WHERE l.st IN ('A', 'T')
