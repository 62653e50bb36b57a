-- Cost type per bill from activity and template keywords.
SELECT id, claim_no, cost_type FROM ({{_bill_cost_type}})
