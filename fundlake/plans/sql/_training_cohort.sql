SELECT c.*, ms.cumulative_cost, ms.activity_score, ct.total_cost, ct.hourly_share,
       CASE WHEN coalesce(starts_with(trim(c.outcome_type_last), 'Returned'), false) THEN 1 ELSE 0 END AS label
FROM rehab_case c
JOIN (SELECT * FROM ({{case_milestones}}) WHERE milestone = 4) ms ON ms.claim_no = c.claim_no
JOIN ({{case_cost_totals}}) ct ON ct.claim_no = c.claim_no
WHERE c.date_closed_last IS NOT NULL AND c.has_non_assessment
  AND c.first_referral >= (SELECT max(first_referral) FROM rehab_case) - INTERVAL 18 MONTH
  AND ms.activity_score >= 0 AND ct.hourly_share >= 0.9 AND trim(c.business_last) <> 'Military'
