-- Cumulative cost and activity score at milestone weeks; -1 when unreached.
WITH w AS ({{weekly_case_effort}}),
mx AS (SELECT claim_no, max(week) AS mw FROM w GROUP BY 1),
m AS (SELECT * FROM (VALUES (2), (4), (6), (8), (12), (16), (20)) t(milestone)),
r AS (
  SELECT mx.claim_no, m.milestone, (mx.mw >= m.milestone OR (m.milestone = 20 AND mx.mw >= 19)) AS reached,
         (SELECT CAST(coalesce(sum(cost), 0) AS DOUBLE) FROM w WHERE w.claim_no = mx.claim_no AND w.week <= m.milestone) AS cc,
         (SELECT count(*) FROM w WHERE w.claim_no = mx.claim_no AND w.week <= m.milestone AND w.minutes >= 10) AS aw
  FROM mx, m WHERE mx.mw >= 2
)
SELECT claim_no, milestone, CASE WHEN reached THEN cc ELSE -1.0 END AS cumulative_cost,
       CASE WHEN reached THEN aw / milestone ELSE -1.0 END AS activity_score
FROM r
