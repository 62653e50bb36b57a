-- Monthly membership status: J (no row a month earlier in the same population),
-- A (row a month earlier), T (added a month after the last present row, unless
-- at the table's last rundate).
WITH snap AS (
  SELECT DISTINCT * REPLACE (
    trim(memship_status) AS memship_status, trim(cover_type) AS cover_type,
    trim(cover_state) AS cover_state, trim(product_code) AS product_code,
    trim(branch_description) AS branch_description, trim(agent_description) AS agent_description,
    trim(sales_channel_description) AS sales_channel_description,
    trim(billing_group_description) AS billing_group_description,
    trim(termination_code) AS termination_code)
  FROM member_snapshot
),
ovs AS (
  SELECT product_id FROM product
  WHERE description LIKE '%Visitor%' OR description LIKE '%Overseas%'
),
s AS (
  SELECT snap.*, CASE WHEN ovs.product_id IS NULL THEN 'domestic' ELSE 'overseas' END AS population
  FROM snap LEFT JOIN ovs ON snap.hosp_product_id = ovs.product_id
  WHERE snap.join_date < snap.rundate
),
last_run AS (SELECT max(rundate) AS last_rundate FROM s),
present AS (
  SELECT s.population, s.membership_id, s.rundate,
         CASE WHEN EXISTS (SELECT 1 FROM s p WHERE p.population = s.population
                             AND p.membership_id = s.membership_id
                             AND p.rundate = s.rundate - INTERVAL 1 MONTH)
              THEN 'A' ELSE 'J' END AS status,
         s.cover_type, s.cover_state,
         coalesce(s.branch_description, lag(s.branch_description) OVER w) AS branch_description,
         coalesce(s.sales_channel_description, lag(s.sales_channel_description) OVER w) AS sales_channel_description,
         s.hosp_product_id, s.extras_product_id, s.ambuln_product_id,
         s.member_arrears, s.member_advance
  FROM s
  WINDOW w AS (PARTITION BY s.population, s.membership_id ORDER BY s.rundate)
),
terms AS (
  SELECT s.population, s.membership_id, CAST(s.rundate + INTERVAL 1 MONTH AS TIMESTAMP) AS rundate,
         'T' AS status, s.cover_type, s.cover_state, s.branch_description,
         s.sales_channel_description, s.hosp_product_id, s.extras_product_id, s.ambuln_product_id,
         CAST(NULL AS DECIMAL(19,4)) AS member_arrears, CAST(NULL AS DECIMAL(19,4)) AS member_advance
  FROM s, last_run
  WHERE s.rundate < last_run.last_rundate
    AND NOT EXISTS (SELECT 1 FROM s n WHERE n.population = s.population
                      AND n.membership_id = s.membership_id
                      AND n.rundate = s.rundate + INTERVAL 1 MONTH)
),
allrows AS (SELECT * FROM present UNION ALL SELECT * FROM terms)
SELECT population, membership_id, rundate, status, cover_type, cover_state, branch_description,
       sales_channel_description, hosp_product_id, extras_product_id, ambuln_product_id,
       CASE WHEN coalesce(hosp_product_id, 0) <> 0 AND coalesce(extras_product_id, 0) <> 0 THEN 'PK'
            WHEN coalesce(hosp_product_id, 0) <> 0 THEN 'HSA'
            WHEN coalesce(extras_product_id, 0) <> 0 THEN 'ESA'
            WHEN coalesce(ambuln_product_id, 0) <> 0 THEN 'ASA'
            ELSE 'NC' END AS cover_class,
       member_arrears, member_advance
FROM allrows
