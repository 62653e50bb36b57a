-- The latest snapshot month against the one before: key coverage and per-column match rates.
WITH s AS (SELECT DISTINCT * FROM member_snapshot),
d AS (SELECT DISTINCT rundate FROM s ORDER BY rundate DESC LIMIT 2),
o AS (SELECT * FROM s WHERE rundate = (SELECT min(rundate) FROM d)),
n AS (SELECT * FROM s WHERE rundate = (SELECT max(rundate) FROM d)),
k AS (
  SELECT (SELECT count(*) FROM o WHERE membership_id NOT IN (SELECT membership_id FROM n)) AS only_old,
         (SELECT count(*) FROM n WHERE membership_id NOT IN (SELECT membership_id FROM o)) AS only_new,
         (SELECT count(*) FROM o) AS no, (SELECT count(*) FROM n) AS nn
),
m AS (
  SELECT 'membership_id' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE abs(coalesce(CAST(o.membership_id AS DOUBLE), 0) - coalesce(CAST(n.membership_id AS DOUBLE), 0)) < 0.0001) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'memship_status' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE coalesce(o.memship_status, 'NA') = coalesce(n.memship_status, 'NA')) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'join_date' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE coalesce(o.join_date, TIMESTAMP '1900-01-01') = coalesce(n.join_date, TIMESTAMP '1900-01-01')) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'date_paidto' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE coalesce(o.date_paidto, TIMESTAMP '1900-01-01') = coalesce(n.date_paidto, TIMESTAMP '1900-01-01')) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'group_id' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE abs(coalesce(CAST(o.group_id AS DOUBLE), 0) - coalesce(CAST(n.group_id AS DOUBLE), 0)) < 0.0001) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'cover_type' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE coalesce(o.cover_type, 'NA') = coalesce(n.cover_type, 'NA')) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'cover_state' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE coalesce(o.cover_state, 'NA') = coalesce(n.cover_state, 'NA')) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'product_code' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE coalesce(o.product_code, 'NA') = coalesce(n.product_code, 'NA')) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'hosp_product_id' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE abs(coalesce(CAST(o.hosp_product_id AS DOUBLE), 0) - coalesce(CAST(n.hosp_product_id AS DOUBLE), 0)) < 0.0001) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'extras_product_id' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE abs(coalesce(CAST(o.extras_product_id AS DOUBLE), 0) - coalesce(CAST(n.extras_product_id AS DOUBLE), 0)) < 0.0001) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'ambuln_product_id' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE abs(coalesce(CAST(o.ambuln_product_id AS DOUBLE), 0) - coalesce(CAST(n.ambuln_product_id AS DOUBLE), 0)) < 0.0001) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'member_arrears' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE abs(coalesce(CAST(o.member_arrears AS DOUBLE), 0) - coalesce(CAST(n.member_arrears AS DOUBLE), 0)) < 0.0001) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'member_advance' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE abs(coalesce(CAST(o.member_advance AS DOUBLE), 0) - coalesce(CAST(n.member_advance AS DOUBLE), 0)) < 0.0001) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'member_arrears_days' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE abs(coalesce(CAST(o.member_arrears_days AS DOUBLE), 0) - coalesce(CAST(n.member_arrears_days AS DOUBLE), 0)) < 0.0001) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'member_advance_days' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE abs(coalesce(CAST(o.member_advance_days AS DOUBLE), 0) - coalesce(CAST(n.member_advance_days AS DOUBLE), 0)) < 0.0001) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'branch_description' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE coalesce(o.branch_description, 'NA') = coalesce(n.branch_description, 'NA')) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'agent_description' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE coalesce(o.agent_description, 'NA') = coalesce(n.agent_description, 'NA')) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'sales_channel_description' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE coalesce(o.sales_channel_description, 'NA') = coalesce(n.sales_channel_description, 'NA')) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'billing_group_description' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE coalesce(o.billing_group_description, 'NA') = coalesce(n.billing_group_description, 'NA')) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'previous_fund_id' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE abs(coalesce(CAST(o.previous_fund_id AS DOUBLE), 0) - coalesce(CAST(n.previous_fund_id AS DOUBLE), 0)) < 0.0001) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'termination_code' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE coalesce(o.termination_code, 'NA') = coalesce(n.termination_code, 'NA')) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'member1_loading' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE abs(coalesce(CAST(o.member1_loading AS DOUBLE), 0) - coalesce(CAST(n.member1_loading AS DOUBLE), 0)) < 0.0001) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'member2_loading' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE abs(coalesce(CAST(o.member2_loading AS DOUBLE), 0) - coalesce(CAST(n.member2_loading AS DOUBLE), 0)) < 0.0001) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
  UNION ALL
  SELECT 'overall_agediscount' AS col, CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE abs(coalesce(CAST(o.overall_agediscount AS DOUBLE), 0) - coalesce(CAST(n.overall_agediscount AS DOUBLE), 0)) < 0.0001) / count(*) END AS rate FROM o JOIN n ON o.membership_id = n.membership_id
),
f AS (
  SELECT 'only_old' AS "check", '' AS "column", CAST(only_old AS DOUBLE) AS value FROM k
  UNION ALL SELECT 'only_old_share', '', CASE WHEN no > 0 THEN only_old / no ELSE 0.0 END FROM k
  UNION ALL SELECT 'only_new', '', CAST(only_new AS DOUBLE) FROM k
  UNION ALL SELECT 'only_new_share', '', CASE WHEN nn > 0 THEN only_new / nn ELSE 0.0 END FROM k
  UNION ALL SELECT 'match_rate', col, rate FROM m
)
SELECT "check", "column", value,
       CASE WHEN "check" = 'match_rate' THEN
              CASE WHEN value >= 1 THEN 'ok' WHEN value > 0.98 THEN 'debug' WHEN value > 0.9 THEN 'warning' ELSE 'error' END
            WHEN value = 0 THEN 'ok' ELSE 'warning' END AS severity
FROM f
