-- Paid totals by service month, paid month and detail type; provider and bed days for hospital only.
WITH cl AS ({{_claim_line_clean}}),
ci AS ({{_claim_item_clean}}),
h AS (SELECT * FROM ci WHERE item_kind = 'H'),
g AS (SELECT * FROM ci WHERE item_kind = 'G'),
d AS (
  SELECT CAST(date_trunc('month', cl.service_date) AS DATE) AS service_month,
         CAST(date_trunc('month', cl.status_date) AS DATE) AS paid_month,
         CASE WHEN h.claim_id IS NULL AND g.claim_id IS NULL THEN 'Hospital'
              WHEN cl.claim_type = 'H' THEN 'Hospital' WHEN cl.claim_type = 'M' THEN 'Medical'
              WHEN cl.claim_type = 'B' THEN 'Ambulance' WHEN cl.claim_type = 'A' THEN 'General' END AS detail_type,
         cl.provider_number_id,
         CASE WHEN h.claim_id IS NOT NULL THEN h.fee ELSE g.fee END AS fee,
         CASE WHEN h.claim_id IS NOT NULL THEN h.benefit ELSE g.benefit END AS benefit,
         h.num_beddays
  FROM cl
  LEFT JOIN h ON h.claim_id = cl.claim_id AND h.claim_line_id = cl.claim_line_id
  LEFT JOIN g ON g.claim_id = cl.claim_id AND g.claim_line_id = cl.claim_line_id
  WHERE cl.claim_line_status_type = 'P'
)
SELECT service_month, paid_month, detail_type,
       CASE WHEN detail_type = 'Hospital' THEN provider_number_id END AS provider_number_id,
       count(*) AS lines, sum(fee) AS fee, sum(benefit) AS benefit,
       CAST(sum(CASE WHEN detail_type = 'Hospital' THEN num_beddays END) AS BIGINT) AS beddays
FROM d GROUP BY 1, 2, 3, 4
