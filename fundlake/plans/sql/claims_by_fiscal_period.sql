-- Paid benefit by fiscal period and claim type, with fiscal-year subtotals and a grand total.
WITH x AS (
  SELECT *, CAST(year(service_date + INTERVAL 6 MONTH) AS INTEGER) AS fiscal_year,
         CAST(year(service_date + INTERVAL 6 MONTH) * 100 + month(service_date + INTERVAL 6 MONTH) AS INTEGER) AS period_key
  FROM ({{_paid_line_benefit}})
)
SELECT CASE WHEN grouping(fiscal_year, period_key, claim_type) = 0 THEN 'detail'
            WHEN grouping(fiscal_year, period_key, claim_type) = 3 THEN 'year' ELSE 'total' END AS level,
       fiscal_year, period_key, claim_type, count(*) AS lines, sum(benefit) AS benefit,
       CAST(sum(benefit) AS DOUBLE) / count(*) AS avg_benefit
FROM x GROUP BY GROUPING SETS ((fiscal_year, period_key, claim_type), (fiscal_year), ())
