SELECT cl.*, mo.benefit
FROM ({{_claim_line_clean}}) cl
JOIN (SELECT claim_id, claim_line_id, sum(benefit) AS benefit FROM ({{_claim_item_clean}}) GROUP BY 1, 2) mo
  ON mo.claim_id = cl.claim_id AND mo.claim_line_id = cl.claim_line_id
WHERE cl.claim_line_status_type = 'P'
