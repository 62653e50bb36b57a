-- Rows per table (day NULL) and per calendar day of the table's date column, for today's check date.
SELECT current_date AS check_date, 'member_snapshot' AS table_name, CAST(rundate AS DATE) AS day, count(*) AS rows
FROM member_snapshot GROUP BY 3
UNION ALL SELECT current_date, 'member_snapshot', NULL, count(*) FROM member_snapshot
UNION ALL SELECT current_date, 'claim_line', CAST(status_date AS DATE), count(*) FROM claim_line GROUP BY 3
UNION ALL SELECT current_date, 'claim_line', NULL, count(*) FROM claim_line
UNION ALL SELECT current_date, 'receipt', CAST(create_datetime AS DATE), count(*) FROM receipt GROUP BY 3
UNION ALL SELECT current_date, 'receipt', NULL, count(*) FROM receipt
