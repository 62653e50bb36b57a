-- Earned contributions against paid benefit per month and kind of cover.
WITH e AS ({{earned_contributions}}),
f AS (SELECT *, CASE claim_type WHEN 'A' THEN 'extras' WHEN 'B' THEN 'ambulance' ELSE 'hospital' END AS line FROM ({{claim_fact}})),
parts AS (
  SELECT report_month AS month, 'hospital' AS line, hospital_part AS part FROM e
  UNION ALL SELECT report_month, 'extras', extras_part FROM e
  UNION ALL SELECT report_month, 'ambulance', ambulance_part FROM e
),
cells AS (
  SELECT month, line FROM (SELECT report_month AS month FROM e UNION SELECT CAST(service_month AS DATE) FROM f),
         (VALUES ('hospital'), ('extras'), ('ambulance')) AS kinds(line)
),
sums AS (
  SELECT month, line,
         coalesce((SELECT sum(part) FROM parts p WHERE p.month = c.month AND p.line = c.line), 0) AS contribution,
         coalesce((SELECT sum(benefit) FROM f WHERE CAST(f.service_month AS DATE) = c.month AND f.line = c.line), 0) AS benefit,
         coalesce((SELECT sum(gross_deficit) FROM f WHERE CAST(f.service_month AS DATE) = c.month AND f.line = c.line), 0) AS gross_deficit
  FROM cells c
)
SELECT month, line, CAST(year(month + INTERVAL 6 MONTH) AS INTEGER) AS fiscal_year, contribution, benefit, gross_deficit,
       contribution - benefit AS margin,
       CASE WHEN contribution <> 0 THEN 100 * CAST(contribution - benefit AS DOUBLE) / CAST(contribution AS DOUBLE) END AS margin_pct
FROM sums
