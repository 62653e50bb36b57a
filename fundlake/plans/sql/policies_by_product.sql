-- Domestic A and J counts per rundate, product slot and product; a hospital
-- package also counts in the extras slot.
WITH status AS ({{membership_status_load}}),
d AS (SELECT * FROM status WHERE population = 'domestic' AND status IN ('A', 'J')),
pkg AS (SELECT product_id FROM product WHERE description LIKE '%Package%'),
slots AS (
  SELECT rundate, status, 'hospital' AS slot, hosp_product_id AS product_id FROM d
  UNION ALL SELECT rundate, status, 'extras', extras_product_id FROM d
  UNION ALL SELECT rundate, status, 'ambulance', ambuln_product_id FROM d
  UNION ALL SELECT d.rundate, d.status, 'extras', d.hosp_product_id FROM d JOIN pkg ON d.hosp_product_id = pkg.product_id
),
counts AS (
  SELECT rundate, slot, product_id, status, count(*) AS policies
  FROM slots WHERE coalesce(product_id, 0) <> 0 GROUP BY ALL
)
SELECT c.rundate, c.slot, c.product_id, trim(p.product_code) AS product_code, c.status, c.policies
FROM counts c LEFT JOIN product p ON p.product_id = c.product_id
