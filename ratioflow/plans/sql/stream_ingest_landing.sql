SELECT table_name, CAST(n AS BIGINT) AS n FROM (
  SELECT table_name, n FROM loaded
  UNION ALL
  SELECT 'quarantined_files', n FROM set_aside
) ORDER BY table_name
