-- One row per claim line with its hospital (H) and general (G) items; hospital values win.
WITH cl AS ({{_claim_line_clean}}),
ci AS ({{_claim_item_clean}}),
h AS (SELECT * FROM ci WHERE item_kind = 'H'),
g AS (SELECT * FROM ci WHERE item_kind = 'G')
SELECT cl.claim_id, cl.claim_line_id, cl.membership_id, cl.person_id, cl.claim_type,
       CASE WHEN h.claim_id IS NULL AND g.claim_id IS NULL THEN 'Hospital'
            WHEN cl.claim_type = 'H' THEN 'Hospital' WHEN cl.claim_type = 'M' THEN 'Medical'
            WHEN cl.claim_type = 'B' THEN 'Ambulance' WHEN cl.claim_type = 'A' THEN 'General' END AS detail_type,
       cl.service_date, cl.status_date,
       CASE WHEN h.claim_id IS NOT NULL THEN h.service_type ELSE g.service_type END AS service_type,
       CASE WHEN h.claim_id IS NOT NULL THEN h.item_number ELSE g.item_number END AS item_number,
       CASE WHEN h.claim_id IS NOT NULL THEN h.num_services ELSE g.num_services END AS num_services,
       CASE WHEN h.claim_id IS NOT NULL THEN h.fee ELSE g.fee END AS fee,
       CASE WHEN h.claim_id IS NOT NULL THEN h.benefit ELSE g.benefit END AS benefit,
       CASE WHEN h.claim_id IS NOT NULL THEN h.excess ELSE g.excess END AS excess,
       CASE WHEN h.claim_id IS NULL AND g.claim_id IS NULL THEN NULL
            ELSE (g.claim_id IS NOT NULL AND coalesce(g.assessing_code_type, 0) <> 0)
              OR (h.claim_id IS NOT NULL AND coalesce(h.assessing_code_type, 0) <> 0) END AS adjusted
FROM cl
LEFT JOIN h ON h.claim_id = cl.claim_id AND h.claim_line_id = cl.claim_line_id
LEFT JOIN g ON g.claim_id = cl.claim_id AND g.claim_line_id = cl.claim_line_id
