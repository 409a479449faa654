SELECT file_name, CAST(position AS BIGINT) AS position,
  json_extract_string(o, '$.claim_id') AS claim_id,
  json_extract_string(o, '$.policy_id') AS policy_id,
  TRY_CAST(json_extract_string(o, '$.loss_date') AS DATE) AS loss_date,
  TRY_CAST(json_extract_string(o, '$.reported_date') AS DATE) AS reported_date,
  TRY_CAST(json_extract_string(o, '$.paid_amount') AS DECIMAL(18,2)) AS paid_amount,
  json_extract_string(o, '$.cause') AS cause
FROM (
  SELECT s.file_name, generate_subscripts(s.objs, 1) - 1 AS position, unnest(s.objs) AS o
  FROM json_shaped s JOIN json_checks c USING (file_name)
  WHERE c.problem IS NULL AND starts_with(regexp_extract(s.file_name, '([^/]*)$', 1), 'claims_')
)
