SELECT r.file_name, r.line_no, r.policy_id, r.t_issue_date AS issue_date, r.state, r.product,
  r.t_face_amount AS face_amount, r.t_annual_premium AS annual_premium, r.policyholder_id, r.status
FROM csv_typed r JOIN csv_checks c USING (file_name)
WHERE c.problem IS NULL AND starts_with(regexp_extract(r.file_name, '([^/]*)$', 1), 'policies_')
