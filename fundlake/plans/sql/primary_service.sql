-- The primary service of each case: priority, then latest closure, then lowest service id; with its class.
WITH s AS (SELECT claim_no, unnest(services, recursive := true) FROM case_file),
kinds AS (
  SELECT lower(trim(code)) AS t, rank, group_name,
         row_number() OVER (PARTITION BY lower(trim(code)) ORDER BY rank, group_name) AS rn
  FROM code_list WHERE code_set = 'SERVICE'
),
r AS (
  SELECT s.*, coalesce(k.rank, 99) AS priority, coalesce(k.group_name, 'other') AS service_class,
         row_number() OVER (PARTITION BY claim_no ORDER BY coalesce(k.rank, 99), date_closed DESC NULLS LAST, case_service_id) AS rn
  FROM s LEFT JOIN kinds k ON k.t = lower(trim(s.service_type)) AND k.rn = 1
)
SELECT claim_no, case_service_id, trim(service_type) AS service_type, priority, service_class, date_requested, date_closed, consultant
FROM r WHERE rn = 1
