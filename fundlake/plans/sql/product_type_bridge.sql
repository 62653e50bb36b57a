-- One row per status row and held product type.
WITH status AS ({{membership_status_load}})
SELECT membership_id, rundate, 'H' AS product_type, hosp_product_id AS product_id, status FROM status WHERE coalesce(hosp_product_id, 0) <> 0
UNION ALL
SELECT membership_id, rundate, 'A', extras_product_id, status FROM status WHERE coalesce(extras_product_id, 0) <> 0
UNION ALL
SELECT membership_id, rundate, 'B', ambuln_product_id, status FROM status WHERE coalesce(ambuln_product_id, 0) <> 0
