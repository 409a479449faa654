SELECT table_name, CAST(n AS BIGINT) AS n FROM (
  SELECT l.table_name, l.n + CASE l.table_name WHEN 'raw_policies' THEN (SELECT COUNT(*) FROM raw_policies)
                                               WHEN 'raw_premium_payments' THEN (SELECT COUNT(*) FROM raw_premium_payments)
                                               ELSE (SELECT COUNT(*) FROM raw_claims) END AS n
  FROM loaded l
  UNION ALL
  SELECT 'quarantined_files', n FROM set_aside
) ORDER BY table_name
