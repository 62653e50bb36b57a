-- First against last cover class and hospital tier per member and fiscal year,
-- where both the first and the last rows are active.
WITH status AS ({{membership_status_load}}),
d AS (
  SELECT st.membership_id, st.rundate, st.status, st.cover_class,
         year(st.rundate + INTERVAL 6 MONTH) AS fiscal_year,
         CASE WHEN coalesce(st.hosp_product_id, 0) = 0 THEN 'No cover'
              ELSE coalesce(trim(p.tier), 'No cover') END AS htier
  FROM status st LEFT JOIN product p ON p.product_id = st.hosp_product_id
  WHERE st.population = 'domestic'
),
r AS (
  SELECT d.*, row_number() OVER (PARTITION BY membership_id, fiscal_year ORDER BY rundate) AS rn_f,
         row_number() OVER (PARTITION BY membership_id, fiscal_year ORDER BY rundate DESC) AS rn_l
  FROM d
)
SELECT CAST(f.fiscal_year AS INTEGER) AS fiscal_year, f.membership_id,
       CASE f.cover_class WHEN 'PK' THEN 'Combined' WHEN 'HSA' THEN 'Hospital only' WHEN 'ESA' THEN 'Extras only'
            WHEN 'ASA' THEN 'Ambulance' ELSE f.cover_class END AS from_cover,
       CASE l.cover_class WHEN 'PK' THEN 'Combined' WHEN 'HSA' THEN 'Hospital only' WHEN 'ESA' THEN 'Extras only'
            WHEN 'ASA' THEN 'Ambulance' ELSE l.cover_class END AS to_cover,
       f.htier AS from_hospital_tier, l.htier AS to_hospital_tier,
       CASE f.htier WHEN 'Gold' THEN 1 WHEN 'Silver Plus' THEN 2 WHEN 'Silver' THEN 3 WHEN 'Bronze Plus' THEN 4
            WHEN 'Bronze' THEN 5 WHEN 'Basic' THEN 6 ELSE 7 END AS from_tier_order,
       CASE l.htier WHEN 'Gold' THEN 1 WHEN 'Silver Plus' THEN 2 WHEN 'Silver' THEN 3 WHEN 'Bronze Plus' THEN 4
            WHEN 'Bronze' THEN 5 WHEN 'Basic' THEN 6 ELSE 7 END AS to_tier_order
FROM r f JOIN r l ON f.membership_id = l.membership_id AND f.fiscal_year = l.fiscal_year
WHERE f.rn_f = 1 AND l.rn_l = 1 AND f.status = 'A' AND l.status = 'A'
