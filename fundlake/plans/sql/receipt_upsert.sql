-- One row per receipt id: the row with the latest create_datetime.
WITH r AS (SELECT DISTINCT receipt_id, membership_id, create_datetime, receipt_amount, rebate_amount,
                  trim(receipt_status_type) AS receipt_status_type, trim(receipt_method_type) AS receipt_method_type
           FROM receipt)
SELECT receipt_id, membership_id, create_datetime, receipt_amount, rebate_amount, receipt_status_type, receipt_method_type
FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY create_datetime DESC) AS k FROM r) WHERE k = 1
