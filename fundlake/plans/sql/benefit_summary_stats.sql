-- Item benefit statistics per service type over paid lines.
WITH cl AS (SELECT * FROM ({{_claim_line_clean}}) WHERE claim_line_status_type = 'P'),
ci AS ({{_claim_item_clean}}),
x AS (SELECT ci.service_type, CAST(ci.benefit AS DOUBLE) AS b FROM ci
      WHERE EXISTS (SELECT 1 FROM cl WHERE cl.claim_id = ci.claim_id AND cl.claim_line_id = ci.claim_line_id))
SELECT service_type, count(b) AS n, avg(b) AS mean, stddev_samp(b) AS stddev,
       quantile_cont(b, 0.25) AS p25, quantile_cont(b, 0.5) AS median, quantile_cont(b, 0.75) AS p75,
       min(b) AS min, max(b) AS max
FROM x GROUP BY 1
