-- Repeated or incomplete key values per keyed table, and a summary row per table.
WITH g AS (
  SELECT 'claim_line' AS table_name, coalesce(CAST(claim_id AS VARCHAR), '') || '|' || coalesce(CAST(claim_line_id AS VARCHAR), '') AS key,
         count(*) AS occurrences, (claim_id IS NULL OR claim_line_id IS NULL) AS has_null
  FROM claim_line GROUP BY claim_id, claim_line_id
  UNION ALL
  SELECT 'receipt', coalesce(CAST(receipt_id AS VARCHAR), ''), count(*), receipt_id IS NULL FROM receipt GROUP BY receipt_id
  UNION ALL
  SELECT 'member_snapshot', coalesce(CAST(membership_id AS VARCHAR), '') || '|' || coalesce(strftime(rundate, '%Y-%m-%d %H:%M:%S'), ''),
         count(*), (membership_id IS NULL OR rundate IS NULL) FROM member_snapshot GROUP BY membership_id, rundate
  UNION ALL
  SELECT 'cover', coalesce(CAST(membership_id AS VARCHAR), '') || '|' || coalesce(CAST(cover_version AS VARCHAR), ''),
         count(*), (membership_id IS NULL OR cover_version IS NULL) FROM cover GROUP BY membership_id, cover_version
)
SELECT table_name, key, occurrences, CAST(NULL AS DOUBLE) AS rate FROM g WHERE occurrences > 1 OR has_null
UNION ALL
SELECT table_name, '*', count(*) FILTER (WHERE occurrences > 1),
       CAST(sum(occurrences) - count(*) AS DOUBLE) / sum(occurrences)
FROM g GROUP BY table_name
