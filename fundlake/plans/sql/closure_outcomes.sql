-- Closure status per case file: the name of an active outcome code, else the case's own text.
WITH active AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY code_id) AS rn
  FROM code_list WHERE code_set = 'OUTCOME' AND is_flagged
)
SELECT c.claim_no, trim(CASE WHEN a.code IS NULL THEN c.outcome_text ELSE a.name END) AS closure_status,
       CASE WHEN a.code IS NOT NULL THEN coalesce(a.group_name = 'RTW', false) END AS is_rtw
FROM case_file c LEFT JOIN active a ON a.code = CAST(c.outcome_code AS VARCHAR) AND a.rn = 1
