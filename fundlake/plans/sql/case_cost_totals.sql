-- Total bill cost per case (positive only) and the hourly share.
WITH g AS (
  SELECT b.claim_no, CAST(sum(CAST(b.sub_total AS DECIMAL(20, 2)) / 100) AS DECIMAL(20, 2)) AS total_cost,
         sum(CASE WHEN b.bill_type = 1 THEN CAST(b.sub_total AS DECIMAL(20, 2)) / 100 END) AS hourly
  FROM case_bill b JOIN rehab_case c ON c.claim_no = b.claim_no GROUP BY 1
)
SELECT claim_no, total_cost, CAST(coalesce(hourly, 0) AS DOUBLE) / CAST(total_cost AS DOUBLE) AS hourly_share
FROM g WHERE total_cost > 0
