-- Deficit and levy units per hospital product at the latest rundate.
WITH s AS (SELECT DISTINCT membership_id, rundate, trim(memship_status) AS st, hosp_product_id, trim(cover_type) AS ct FROM member_snapshot)
SELECT hosp_product_id, count(*) AS memberships,
       CAST(sum(CASE WHEN ct IN ('C', 'F', 'E', 'D') THEN 2 ELSE 1 END) AS BIGINT) AS deficit_units,
       CAST(sum(CASE WHEN ct = 'S' THEN 1 ELSE 2 END) AS BIGINT) AS levy_units
FROM s WHERE rundate = (SELECT max(rundate) FROM s) AND st = 'A' AND hosp_product_id > 0
GROUP BY 1
