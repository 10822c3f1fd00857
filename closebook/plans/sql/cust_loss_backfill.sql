-- Every weekly and monthly loss report, each with its own totals to date.
WITH losses AS (
    SELECT t.*, c.customer_id
    FROM (SELECT DISTINCT * FROM claim_transactions) t
    JOIN claims c USING (claim_id)
    WHERE booked_at IS NOT NULL AND customer_id IS NOT NULL
),
tagged AS (
    SELECT *, 'weekly' AS schedule_type,
           date_trunc('week', booked_at + INTERVAL 2 DAY)::DATE + 5 AS run_date
    FROM losses
    UNION ALL
    SELECT *, 'monthly', (date_trunc('month', booked_at) + INTERVAL 1 MONTH)::DATE FROM losses
)
SELECT schedule_type, run_date, customer_id, count(*) AS period_losses,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS period_amount,
       coalesce(sum(sum(amount)) OVER so_far, 0)::DECIMAL(22, 2) AS to_date_amount
FROM tagged
GROUP BY schedule_type, run_date, customer_id
WINDOW so_far AS (PARTITION BY schedule_type, customer_id ORDER BY run_date)
