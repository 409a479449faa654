SELECT 'raw_policies' AS table_name, (SELECT COUNT(*) FROM raw_policies) AS n_rows,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_policies)) AS n_distinct,
  (SELECT COUNT(*) FROM raw_policies) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_policies)) AS n_repeats
UNION ALL
SELECT 'raw_premium_payments', (SELECT COUNT(*) FROM raw_premium_payments),
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_premium_payments)),
  (SELECT COUNT(*) FROM raw_premium_payments) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_premium_payments))
UNION ALL
SELECT 'raw_claims', (SELECT COUNT(*) FROM raw_claims),
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_claims)),
  (SELECT COUNT(*) FROM raw_claims) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_claims))
