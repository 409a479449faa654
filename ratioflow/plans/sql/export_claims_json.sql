SELECT claim_id, policy_id, loss_date, reported_date, paid_amount, cause FROM raw_claims
