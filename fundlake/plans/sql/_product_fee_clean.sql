SELECT product_id, upper(trim(cover_state)) AS cs, trim(cover_type) AS ct, product_fee_version AS v, fee_from_date,
       product_fee_amount AS amt
FROM product_fee
