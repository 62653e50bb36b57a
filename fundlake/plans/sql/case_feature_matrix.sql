-- Long-form encoded features per cohort case: one-hot levels and population z-scores (NULL -> 0).
WITH f AS (
  SELECT claim_no,
         coalesce(trim(injury_type), 'Unknown') AS injury_type, coalesce(trim(gender), 'Unknown') AS gender,
         coalesce(trim(state), 'Unknown') AS state, coalesce(trim(employer_size), 'Unknown') AS employer_size,
         coalesce(trim(business_last), 'Unknown') AS business_last,
         CAST(claimant_age AS DOUBLE) AS claimant_age, CAST(referral_delay_days AS DOUBLE) AS referral_delay_days,
         CAST(pre_injury_hours AS DOUBLE) AS pre_injury_hours, CAST(cumulative_cost AS DOUBLE) AS cumulative_cost,
         CAST(activity_score AS DOUBLE) AS activity_score
  FROM ({{_training_cohort}})
),
cat AS (
  SELECT claim_no, 'injury_type' AS col, injury_type AS lv FROM f UNION ALL
  SELECT claim_no, 'gender', gender FROM f UNION ALL
  SELECT claim_no, 'state', state FROM f UNION ALL
  SELECT claim_no, 'employer_size', employer_size FROM f UNION ALL
  SELECT claim_no, 'business_last', business_last FROM f
),
levels AS (SELECT DISTINCT col, lv FROM cat),
num AS (
  SELECT claim_no, 'claimant_age' AS feature, claimant_age AS v FROM f UNION ALL
  SELECT claim_no, 'referral_delay_days', referral_delay_days FROM f UNION ALL
  SELECT claim_no, 'pre_injury_hours', pre_injury_hours FROM f UNION ALL
  SELECT claim_no, 'cumulative_cost', cumulative_cost FROM f UNION ALL
  SELECT claim_no, 'activity_score', activity_score FROM f
),
st AS (SELECT feature, avg(v) AS m, stddev_pop(v) AS s FROM num GROUP BY 1)
SELECT c.claim_no, l.col || '_' || l.lv AS feature, CASE WHEN c.lv = l.lv THEN 1.0 ELSE 0.0 END AS value
FROM cat c JOIN levels l ON l.col = c.col
UNION ALL
SELECT n.claim_no, n.feature,
       CASE WHEN st.s IS NULL OR st.s = 0 OR n.v IS NULL THEN 0.0 ELSE (n.v - st.m) / st.s END
FROM num n JOIN st ON st.feature = n.feature
