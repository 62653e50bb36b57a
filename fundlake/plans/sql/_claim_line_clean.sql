SELECT DISTINCT claim_id, claim_line_id, membership_id, person_id, trim(provider_number_id) AS provider_number_id,
       episode_id, product_id, trim(claim_type) AS claim_type, trim(claim_line_status_type) AS claim_line_status_type,
       service_date, status_date
FROM claim_line
