-- Per closed case and week since referral: bills, cost and minutes, zero-filled up to closure (max week 19).
WITH c AS (
  SELECT claim_no, first_referral, date_closed_last,
         least(CAST(floor((date_closed_last - first_referral) / 7) AS INTEGER) + 1, 19) AS last_week
  FROM rehab_case WHERE date_closed_last IS NOT NULL
),
b AS (
  SELECT bt.claim_no, CAST(floor((CAST(bt.bill_date AS DATE) - c.first_referral) / 7) AS INTEGER) + 1 AS week,
         CAST(bt.sub_total AS DECIMAL(20, 2)) / 100 AS cost, coalesce(bt.minutes, 0) AS minutes, bt.cost_type
  FROM ({{_bill_cost_type}}) bt JOIN c ON c.claim_no = bt.claim_no
  WHERE CAST(bt.bill_date AS DATE) - c.first_referral >= 0 AND bt.cost_type <> 'Reporting'
),
g AS (
  SELECT claim_no, week, count(*) AS bills, sum(cost) AS cost, sum(minutes) AS minutes,
         sum(CASE WHEN cost_type = 'Contact' THEN cost ELSE 0 END) AS contact_cost,
         sum(CASE WHEN cost_type = 'Assessment' THEN cost ELSE 0 END) AS assessment_cost,
         sum(CASE WHEN cost_type = 'Report' THEN cost ELSE 0 END) AS report_cost
  FROM b GROUP BY 1, 2
),
spine AS (SELECT c.claim_no, w.week FROM c, range(1, 20) AS w(week) WHERE w.week <= c.last_week)
SELECT s.claim_no, CAST(s.week AS INTEGER) AS week, coalesce(g.bills, 0) AS bills,
       CAST(coalesce(g.cost, 0) AS DECIMAL(20, 2)) AS cost, CAST(coalesce(g.minutes, 0) AS BIGINT) AS minutes,
       CAST(coalesce(g.contact_cost, 0) AS DECIMAL(20, 2)) AS contact_cost,
       CAST(coalesce(g.assessment_cost, 0) AS DECIMAL(20, 2)) AS assessment_cost,
       CAST(coalesce(g.report_cost, 0) AS DECIMAL(20, 2)) AS report_cost
FROM spine s LEFT JOIN g ON g.claim_no = s.claim_no AND g.week = s.week
