-- The ten costliest customers of each monthly run, with their place a month before.
WITH losses AS (
    SELECT t.*, c.customer_id
    FROM (SELECT DISTINCT * FROM claim_transactions) t
    JOIN claims c USING (claim_id)
    WHERE booked_at IS NOT NULL AND customer_id IS NOT NULL
),
costs AS (
    SELECT (date_trunc('month', booked_at) + INTERVAL 1 MONTH)::DATE AS run_date, customer_id,
           sum(amount)::DECIMAL(22, 2) AS period_amount
    FROM losses
    GROUP BY ALL
),
ranked AS (
    SELECT *, (row_number() OVER ranking)::INT AS place
    FROM costs
    WHERE period_amount > 0
    WINDOW ranking AS (PARTITION BY run_date ORDER BY period_amount DESC, customer_id)
)
SELECT r.run_date, r.place, r.customer_id, customer_name, r.period_amount, p.place AS previous_place
FROM ranked r
LEFT JOIN policyholders USING (customer_id)
LEFT JOIN ranked p ON p.customer_id = r.customer_id AND p.run_date = r.run_date - INTERVAL 1 MONTH
WHERE r.place <= 10
