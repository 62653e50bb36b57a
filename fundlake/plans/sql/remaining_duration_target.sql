-- Days left after week 4, trimmed strictly below the 0.85 quantile, with ln(10 x days) (0 -> median).
WITH c AS (SELECT *, CAST(greatest(0, (date_closed_last - first_referral) - 28) AS INTEGER) AS remaining_days
           FROM ({{_training_cohort}})),
k AS (SELECT * FROM c WHERE remaining_days < (SELECT quantile_cont(remaining_days, 0.85) FROM c)),
med AS (SELECT quantile_cont(remaining_days, 0.5) AS m FROM k)
SELECT claim_no, remaining_days,
       CAST(CASE WHEN referral_delay_days BETWEEN 0 AND 1000 THEN referral_delay_days END AS INTEGER) AS referral_delay,
       ln(10 * CAST(CASE WHEN remaining_days = 0 THEN (SELECT m FROM med) ELSE remaining_days END AS DOUBLE)) AS log_target
FROM k
