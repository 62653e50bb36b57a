SELECT b.*,
  CASE WHEN act = 'Travel' THEN 'Travel'
       WHEN tpl IN ('Coaching', 'Case Conference', 'Travel', 'Review', 'Assessment') THEN tpl
       WHEN tpl = 'Report' AND act = 'Other' THEN 'Report'
       ELSE act END AS cost_type
FROM (
  SELECT b0.*,
    CASE WHEN a LIKE '%travel%' THEN 'Travel' WHEN a LIKE '%review%' THEN 'Review' WHEN a LIKE '%report%' THEN 'Report'
         WHEN a LIKE '%assessment%' THEN 'Assessment'
         WHEN a LIKE '%communic%' OR a LIKE '%email%' OR a LIKE '%phone%' OR a LIKE '%liais%' THEN 'Contact'
         WHEN a LIKE '%conference%' THEN 'Case Conference'
         WHEN a LIKE '%coaching%' OR a LIKE '%training%' THEN 'Coaching' ELSE 'Other' END AS act,
    CASE WHEN t LIKE '%contact%' THEN 'Contact' WHEN t LIKE '%travel%' THEN 'Travel' WHEN t LIKE '%review%' THEN 'Review'
         WHEN t LIKE '%report%' THEN 'Report' WHEN t LIKE '%conference%' THEN 'Case Conference'
         WHEN t LIKE '%coaching%' OR t LIKE '%training%' THEN 'Coaching' WHEN t LIKE '%assessment%' THEN 'Assessment'
         ELSE 'Other' END AS tpl
  FROM (SELECT *, lower(trim(coalesce(activity_name, 'unknown'))) AS a, lower(trim(coalesce(template_name, 'unknown'))) AS t
        FROM case_bill) b0
) b
