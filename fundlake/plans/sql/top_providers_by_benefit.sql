-- The 100 providers with the highest paid benefit per fiscal year.
WITH cl AS (SELECT * FROM ({{_claim_line_clean}}) WHERE claim_line_status_type = 'P' AND provider_number_id IS NOT NULL),
ci AS ({{_claim_item_clean}}),
g AS (
  SELECT CAST(year(cl.service_date + INTERVAL 6 MONTH) AS INTEGER) AS fiscal_year, cl.provider_number_id,
         sum(ci.benefit) AS benefit, count(DISTINCT cl.membership_id) AS members
  FROM cl JOIN ci ON ci.claim_id = cl.claim_id AND ci.claim_line_id = cl.claim_line_id
  GROUP BY 1, 2
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY fiscal_year ORDER BY benefit DESC NULLS LAST, provider_number_id) AS INTEGER) AS rank FROM g)
SELECT fiscal_year, rank, provider_number_id, benefit, members FROM r WHERE rank <= 100
