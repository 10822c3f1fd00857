-- The monthly loss history as a full rebuild gives it, with the last load behind each total.
WITH losses AS (
    SELECT t.*, c.customer_id
    FROM (SELECT DISTINCT * FROM claim_transactions) t
    JOIN claims c USING (claim_id)
    WHERE booked_at IS NOT NULL AND customer_id IS NOT NULL
),
tagged AS (
    SELECT *, (date_trunc('month', booked_at) + INTERVAL 1 MONTH)::DATE AS run_date,
           CASE WHEN loaded_at < TIMESTAMPTZ '2023-07-01 00:00:00+00' THEN 1
                WHEN loaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 2
                WHEN loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 3
                ELSE 4 END AS batch
    FROM losses
)
SELECT run_date, customer_id, count(*) AS period_losses,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS period_amount,
       coalesce(sum(sum(amount)) OVER so_far, 0)::DECIMAL(22, 2) AS to_date_amount,
       max(max(batch)) OVER so_far AS last_batch
FROM tagged
GROUP BY run_date, customer_id
WINDOW so_far AS (PARTITION BY customer_id ORDER BY run_date)
