SELECT DISTINCT * REPLACE (trim(receipt_status_type) AS receipt_status_type, trim(receipt_method_type) AS receipt_method_type)
FROM receipt
