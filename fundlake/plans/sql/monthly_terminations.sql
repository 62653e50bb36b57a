-- Terminations per month by reason, destination fund and tenure band; reason and
-- fund from the snapshot row in the same month as the T row.
WITH snap AS (
  SELECT DISTINCT * REPLACE (trim(memship_status) AS memship_status, trim(termination_code) AS termination_code,
                             trim(cover_type) AS cover_type, trim(cover_state) AS cover_state,
                             trim(product_code) AS product_code, trim(branch_description) AS branch_description,
                             trim(agent_description) AS agent_description,
                             trim(sales_channel_description) AS sales_channel_description,
                             trim(billing_group_description) AS billing_group_description)
  FROM member_snapshot
),
ovs AS (SELECT product_id FROM product WHERE description LIKE '%Visitor%' OR description LIKE '%Overseas%'),
s AS (
  SELECT snap.*, CASE WHEN ovs.product_id IS NULL THEN 'domestic' ELSE 'overseas' END AS population
  FROM snap LEFT JOIN ovs ON snap.hosp_product_id = ovs.product_id
  WHERE snap.join_date < snap.rundate
),
last_run AS (SELECT max(rundate) AS last_rundate FROM s),
t AS (
  SELECT s.membership_id, CAST(s.rundate + INTERVAL 1 MONTH AS TIMESTAMP) AS rundate, s.join_date
  FROM s, last_run
  WHERE s.rundate < last_run.last_rundate
    AND NOT EXISTS (SELECT 1 FROM s n WHERE n.population = s.population AND n.membership_id = s.membership_id
                      AND n.rundate = s.rundate + INTERVAL 1 MONTH)
),
src AS (SELECT DISTINCT membership_id, rundate, termination_code, previous_fund_id FROM snap),
y AS (
  SELECT t.rundate, src.termination_code, src.previous_fund_id,
         year(t.rundate) - year(t.join_date) AS years
  FROM t LEFT JOIN src ON src.membership_id = t.membership_id AND src.rundate = t.rundate
)
SELECT rundate, termination_code, previous_fund_id,
       CASE WHEN years IS NULL THEN 'NA' WHEN years < 1 THEN 'L<1' WHEN years < 3 THEN 'L01-02'
            WHEN years < 5 THEN 'L03-04' WHEN years < 8 THEN 'L05-07' WHEN years < 11 THEN 'L08-10'
            WHEN years < 16 THEN 'L11-15' WHEN years < 21 THEN 'L16-20' ELSE 'L21+' END AS tenure_band,
       count(*) AS terminations
FROM y GROUP BY ALL
