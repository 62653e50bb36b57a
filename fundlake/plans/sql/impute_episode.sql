-- Paid hospital and medical lines; a missing episode takes the person's highest episode that day.
WITH cl AS (SELECT * FROM ({{_claim_line_clean}}) WHERE claim_line_status_type = 'P' AND claim_type IN ('H', 'M')),
best AS (
  SELECT person_id, CAST(service_date AS DATE) AS d, max(episode_id) AS e
  FROM cl WHERE person_id IS NOT NULL AND episode_id IS NOT NULL GROUP BY 1, 2
)
SELECT cl.claim_id, cl.claim_line_id, cl.person_id, cl.service_date, coalesce(cl.episode_id, best.e) AS episode_id_final,
       (cl.episode_id IS NULL AND coalesce(cl.episode_id, best.e) IS NOT NULL) AS imputed
FROM cl LEFT JOIN best ON best.person_id = cl.person_id AND best.d = CAST(cl.service_date AS DATE)
