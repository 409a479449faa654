SELECT r.file_name, r.line_no, r.policy_id, r.t_payment_date AS payment_date, r.t_amount AS amount, r.payment_method
FROM csv_typed r JOIN csv_checks c USING (file_name)
WHERE c.problem IS NULL AND starts_with(regexp_extract(r.file_name, '([^/]*)$', 1), 'premium_payments_')
