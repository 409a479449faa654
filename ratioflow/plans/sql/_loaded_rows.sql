-- Rows each loadable landing file contributes, and the files set aside.
loaded AS (
  SELECT 'raw_policies' AS table_name, COUNT(*) AS n FROM csv_typed r JOIN csv_checks c USING (file_name)
    WHERE c.problem IS NULL AND starts_with(regexp_extract(r.file_name, '([^/]*)$', 1), 'policies_')
  UNION ALL
  SELECT 'raw_premium_payments', COUNT(*) FROM csv_typed r JOIN csv_checks c USING (file_name)
    WHERE c.problem IS NULL AND starts_with(regexp_extract(r.file_name, '([^/]*)$', 1), 'premium_payments_')
  UNION ALL
  SELECT 'raw_claims', COALESCE(SUM(len(s.objs)), 0) FROM json_shaped s JOIN json_checks c USING (file_name)
    WHERE c.problem IS NULL AND starts_with(regexp_extract(s.file_name, '([^/]*)$', 1), 'claims_')
),
set_aside AS (
  SELECT (SELECT COUNT(*) FROM csv_checks WHERE problem IS NOT NULL)
       + (SELECT COUNT(*) FROM json_checks WHERE problem IS NOT NULL) AS n
)
