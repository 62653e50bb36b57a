-- Monthly arrears history: flag, bracket, consecutive-month streak, billing change and dishonours.
WITH s AS (SELECT DISTINCT membership_id, rundate, date_paidto, member_arrears_days, trim(billing_group_description) AS bg
           FROM member_snapshot),
f AS (SELECT *, date_paidto < rundate - INTERVAL 1 DAY AS in_arrears FROM s),
g AS (SELECT *, sum(CASE WHEN coalesce(in_arrears, false) THEN 0 ELSE 1 END)
                  OVER (PARTITION BY membership_id ORDER BY rundate ROWS UNBOUNDED PRECEDING) AS island,
             lag(bg) OVER (PARTITION BY membership_id ORDER BY rundate) AS prev_bg,
             row_number() OVER (PARTITION BY membership_id ORDER BY rundate) AS rn
      FROM f),
h AS (SELECT *, CASE WHEN coalesce(in_arrears, false)
                     THEN count(*) FILTER (WHERE coalesce(in_arrears, false))
                          OVER (PARTITION BY membership_id, island ORDER BY rundate ROWS UNBOUNDED PRECEDING)
                     ELSE 0 END AS streak
      FROM g),
d AS (SELECT membership_id, CAST(date_trunc('month', create_datetime) AS DATE) AS m, count(DISTINCT receipt_id) AS n
      FROM ({{_receipt_clean}}) WHERE receipt_status_type = 'D' GROUP BY 1, 2)
SELECT h.membership_id, h.rundate, h.in_arrears,
       CASE WHEN member_arrears_days IS NULL THEN NULL WHEN member_arrears_days <= 0 THEN 'Not in Arrears'
            WHEN member_arrears_days <= 10 THEN '0-10' WHEN member_arrears_days <= 20 THEN '11-20'
            WHEN member_arrears_days <= 30 THEN '21-30' WHEN member_arrears_days <= 60 THEN '31-60'
            WHEN member_arrears_days <= 90 THEN '61-90' ELSE '91+' END AS bracket,
       CAST(h.streak AS INTEGER) AS streak,
       CASE WHEN h.rn = 1 THEN false ELSE h.bg IS DISTINCT FROM h.prev_bg END AS billing_changed,
       coalesce(d.n, 0) AS dishonours
FROM h LEFT JOIN d ON d.membership_id = h.membership_id AND d.m = CAST(h.rundate - INTERVAL 1 MONTH AS DATE)
