-- Members paying in both of two consecutive months, only the earlier or only the later.
WITH mm AS (SELECT DISTINCT membership_id, CAST(date_trunc('month', create_datetime) AS DATE) AS month
            FROM ({{_receipt_clean}}) WHERE receipt_status_type IN ('P', 'U', 'A')),
months AS (SELECT DISTINCT month FROM mm),
pairs AS (SELECT month FROM months WHERE CAST(month - INTERVAL 1 MONTH AS DATE) IN (SELECT month FROM months)),
c AS (
  SELECT p.month,
         (SELECT count(*) FROM mm a WHERE a.month = p.month AND EXISTS
            (SELECT 1 FROM mm b WHERE b.membership_id = a.membership_id AND b.month = CAST(p.month - INTERVAL 1 MONTH AS DATE))) AS n_both,
         (SELECT count(*) FROM mm b WHERE b.month = CAST(p.month - INTERVAL 1 MONTH AS DATE) AND NOT EXISTS
            (SELECT 1 FROM mm a WHERE a.membership_id = b.membership_id AND a.month = p.month)) AS n_prev,
         (SELECT count(*) FROM mm a WHERE a.month = p.month AND NOT EXISTS
            (SELECT 1 FROM mm b WHERE b.membership_id = a.membership_id AND b.month = CAST(p.month - INTERVAL 1 MONTH AS DATE))) AS n_next
  FROM pairs p
)
SELECT month, 'both' AS set_name, n_both AS members FROM c
UNION ALL SELECT month, 'only_prev', n_prev FROM c
UNION ALL SELECT month, 'only_next', n_next FROM c
