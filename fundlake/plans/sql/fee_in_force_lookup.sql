-- Weekly fee in force for each snapshot row's hospital product: highest started version, higher amount on a tie.
WITH s AS (SELECT DISTINCT membership_id, rundate, hosp_product_id, upper(trim(cover_state)) AS cs, trim(cover_type) AS ct
           FROM member_snapshot WHERE hosp_product_id > 0),
f AS ({{_product_fee_clean}}),
c AS (
  SELECT s.membership_id, s.rundate, max(f.v) AS v
  FROM s JOIN f ON f.product_id = s.hosp_product_id AND f.cs = s.cs AND f.ct = s.ct AND f.fee_from_date <= s.rundate
  GROUP BY 1, 2
),
a AS (
  SELECT s.membership_id, s.rundate, c.v, max(f.amt) AS amt
  FROM s JOIN c ON c.membership_id = s.membership_id AND c.rundate = s.rundate
  JOIN f ON f.product_id = s.hosp_product_id AND f.cs = s.cs AND f.ct = s.ct AND f.v = c.v AND f.fee_from_date <= s.rundate
  GROUP BY 1, 2, 3
)
SELECT s.membership_id, s.rundate, s.hosp_product_id, a.v AS product_fee_version, a.amt AS weekly_fee
FROM s LEFT JOIN a ON a.membership_id = s.membership_id AND a.rundate = s.rundate
