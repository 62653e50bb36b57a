-- Monthly history without L and P rows, with the primary person; destination fund only on T rows.
WITH snap AS (
  SELECT DISTINCT * REPLACE (trim(memship_status) AS memship_status, trim(cover_type) AS cover_type,
                             trim(cover_state) AS cover_state, trim(product_code) AS product_code,
                             trim(branch_description) AS branch_description, trim(agent_description) AS agent_description,
                             trim(sales_channel_description) AS sales_channel_description,
                             trim(billing_group_description) AS billing_group_description,
                             trim(termination_code) AS termination_code)
  FROM member_snapshot
),
prim AS (SELECT membership_id, min(person_id) AS pid FROM person_membership WHERE relationship = 1 GROUP BY 1)
SELECT DISTINCT s.membership_id, s.rundate, s.memship_status, prim.pid AS primary_person_id, p.surname,
       p.date_of_birth, s.cover_type, s.cover_state,
       CASE WHEN s.memship_status = 'T' THEN s.previous_fund_id END AS previous_fund_id
FROM snap s LEFT JOIN prim ON prim.membership_id = s.membership_id
LEFT JOIN person p ON p.person_id = prim.pid
WHERE s.memship_status NOT IN ('L', 'P')
