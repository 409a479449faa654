SELECT policy_id, payment_date, amount, COUNT(*) AS n_rows, COUNT(DISTINCT payment_method) AS n_methods,
  COUNT(DISTINCT ingested_at) AS n_loads, CAST(amount * (COUNT(*) - 1) AS DECIMAL(28,2)) AS extra_amount
FROM raw_premium_payments
WHERE policy_id IS NOT NULL AND payment_date IS NOT NULL AND amount IS NOT NULL
GROUP BY policy_id, payment_date, amount HAVING COUNT(*) >= 2
