-- Total paid benefit per claim in twelve bands.
WITH cl AS ({{_claim_line_clean}}),
ci AS ({{_claim_item_clean}}),
per AS (
  SELECT cl.claim_id, sum(ci.benefit) AS claim_benefit
  FROM cl LEFT JOIN ci ON ci.claim_id = cl.claim_id AND ci.claim_line_id = cl.claim_line_id
  WHERE cl.claim_line_status_type = 'P' GROUP BY 1
)
SELECT claim_id, claim_benefit,
       CASE WHEN claim_benefit < 0 THEN '<$0' WHEN claim_benefit < 5 THEN '0-$4.99' WHEN claim_benefit < 10 THEN '5-$9.99'
            WHEN claim_benefit < 15 THEN '10-$14.99' WHEN claim_benefit < 20 THEN '15-$19.99'
            WHEN claim_benefit < 25 THEN '20-$24.99' WHEN claim_benefit < 30 THEN '25-$29.99'
            WHEN claim_benefit < 50 THEN '30-$49.99' WHEN claim_benefit < 100 THEN '50-$99.99'
            WHEN claim_benefit < 500 THEN '100-$499.99' WHEN claim_benefit < 1000 THEN '500-$999.99'
            ELSE '$1000+' END AS benefit_cohort
FROM per
