SELECT DISTINCT claim_id, claim_line_id, trim(item_kind) AS item_kind, trim(service_type) AS service_type,
       trim(item_number) AS item_number, num_services, fee, benefit, excess, assessing_code_type, num_beddays,
       admission_date, discharge_date
FROM claim_item
