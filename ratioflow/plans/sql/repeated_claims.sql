SELECT claim_id, COUNT(*) AS n_rows, COUNT(DISTINCT paid_amount) AS n_amounts, COUNT(DISTINCT ingested_at) AS n_loads,
  MIN(paid_amount) AS min_paid, MAX(paid_amount) AS max_paid,
  MIN(ingested_at) AS first_ingested_at, MAX(ingested_at) AS last_ingested_at
FROM raw_claims WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING COUNT(*) >= 2
