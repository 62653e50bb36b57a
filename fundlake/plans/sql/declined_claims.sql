-- Terminal lines of the last 24 months with a decline code, optical items starting with 6 excluded.
WITH cl AS ({{_claim_line_clean}}),
ci AS ({{_claim_item_clean}}),
a AS (SELECT max(status_date) AS as_of FROM claim_line),
x AS (
  SELECT cl.claim_id, cl.claim_line_id, ci.item_kind, cl.membership_id, cl.status_date, cl.service_date,
         ci.item_number, ci.assessing_code_type, ci.fee
  FROM cl JOIN ci ON ci.claim_id = cl.claim_id AND ci.claim_line_id = cl.claim_line_id, a
  WHERE cl.claim_line_status_type IN ('R', 'C') AND cl.status_date >= a.as_of - INTERVAL 24 MONTH
    AND ci.assessing_code_type IS NOT NULL AND ci.assessing_code_type <> 0
    AND NOT (ci.item_number LIKE '6%' AND ci.service_type = 'OPT')
)
SELECT DISTINCT x.claim_id, x.claim_line_id, x.item_kind, x.membership_id, x.status_date, x.item_number,
       x.assessing_code_type, x.fee,
       (SELECT max(c.cover_version) FROM cover c WHERE c.membership_id = x.membership_id
          AND c.cover_from_date <= x.service_date) AS cover_version
FROM x
