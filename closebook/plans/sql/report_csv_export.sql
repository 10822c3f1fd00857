-- The claims of each monthly run, which must come back from CSV unchanged.
SELECT (date_trunc('month', reported_at) + INTERVAL 1 MONTH)::DATE AS run_date,
       claim_id, customer_id, reported_at, injured, description
FROM claims
WHERE reported_at IS NOT NULL
