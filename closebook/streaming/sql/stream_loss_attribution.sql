-- Each claim transaction with its claim's customer and age.
SELECT txn_id, claim_id, customer_id,
       date_trunc('week', booked_at + INTERVAL 2 DAY)::DATE + 5 AS run_date,
       amount, (booked_at::DATE - reported_at::DATE)::INT AS claim_age_days
FROM (SELECT DISTINCT * FROM claim_transactions)
JOIN claims USING (claim_id)
WHERE booked_at IS NOT NULL
