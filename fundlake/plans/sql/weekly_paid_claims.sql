-- Paid lines, claims and benefit per week ending Sunday of the status date.
WITH x AS (SELECT *, CAST(status_date AS DATE) + CAST((7 - dayofweek(status_date)) % 7 AS INTEGER) AS week_ending
           FROM ({{_paid_line_benefit}}))
SELECT week_ending, count(*) AS lines, count(DISTINCT claim_id) AS claims, sum(benefit) AS benefit FROM x GROUP BY 1
