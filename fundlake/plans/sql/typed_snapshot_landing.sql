-- Typed, trimmed snapshot rows that pass validation, one per (membership_id, rundate).
WITH t AS (
  SELECT membership_id, rundate, nullif(trim(memship_status), '') AS memship_status, join_date, date_paidto,
         nullif(trim(cover_type), '') AS cover_type, upper(nullif(trim(cover_state), '')) AS cover_state,
         nullif(trim(product_code), '') AS product_code, hosp_product_id, extras_product_id, ambuln_product_id,
         member_arrears, member_advance
  FROM member_snapshot
)
SELECT DISTINCT * FROM t
WHERE membership_id IS NOT NULL AND rundate IS NOT NULL AND rundate = date_trunc('month', rundate)
  AND memship_status IN ('A', 'T', 'P', 'L')
