-- Each monthly total to date, and the part of it that was loaded when the run closed.
WITH losses AS (
    SELECT t.*, c.customer_id
    FROM (SELECT DISTINCT * FROM claim_transactions) t
    JOIN claims c USING (claim_id)
    WHERE booked_at IS NOT NULL AND customer_id IS NOT NULL
),
runs AS (
    SELECT DISTINCT customer_id,
           (date_trunc('month', booked_at) + INTERVAL 1 MONTH)::DATE AS run_date
    FROM losses
),
seen AS (
    SELECT run_date, runs.customer_id, amount,
           loaded_at < timezone('America/Chicago', run_date::TIMESTAMP) AS known
    FROM runs
    JOIN losses ON losses.customer_id = runs.customer_id AND booked_at < run_date
)
SELECT run_date, customer_id, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS to_date_amount,
       coalesce(sum(amount) FILTER (known), 0)::DECIMAL(22, 2) AS known_to_date_amount,
       count(*) FILTER (NOT known) AS unknown_losses
FROM seen
GROUP BY ALL
