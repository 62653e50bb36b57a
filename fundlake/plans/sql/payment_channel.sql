-- Receipts per member, month and method with dishonours, next month's branch and the latest method.
WITH r0 AS (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY create_datetime) AS k FROM ({{_receipt_clean}})),
r AS (SELECT *, coalesce(receipt_method_type, 'Unknown') AS method,
             CAST(date_trunc('month', create_datetime) AS DATE) AS month FROM r0 WHERE k = 1),
g AS (SELECT membership_id, month, method, count(*) AS receipts, sum(receipt_amount) AS amount,
             count(*) FILTER (WHERE receipt_status_type = 'D') AS dishonoured FROM r GROUP BY 1, 2, 3),
l AS (SELECT membership_id, method AS latest_method FROM (
        SELECT membership_id, method, row_number() OVER (PARTITION BY membership_id ORDER BY create_datetime DESC, receipt_id DESC) AS q
        FROM r) WHERE q = 1),
b AS (SELECT DISTINCT membership_id, rundate, trim(branch_description) AS branch_description FROM member_snapshot)
SELECT g.membership_id, g.month, g.method, g.receipts, g.amount, g.dishonoured, b.branch_description, l.latest_method
FROM g LEFT JOIN b ON b.membership_id = g.membership_id AND b.rundate = g.month + INTERVAL 1 MONTH
LEFT JOIN l ON l.membership_id = g.membership_id
