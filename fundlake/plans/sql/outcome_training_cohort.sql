-- Closed, non-assessment-only cases referred within 18 months that reached week 4 with hourly share >= 0.9.
SELECT claim_no, CAST(label AS INTEGER) AS label, cumulative_cost, activity_score, total_cost FROM ({{_training_cohort}})
