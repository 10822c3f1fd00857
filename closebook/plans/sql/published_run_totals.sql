-- The count and total of every daily payment run and every weekly and monthly loss run.
WITH losses AS (
    SELECT customer_id, booked_at, amount
    FROM (SELECT DISTINCT * FROM claim_transactions)
    JOIN claims USING (claim_id)
    WHERE customer_id IS NOT NULL
),
reported AS (
    SELECT 'payment' AS report_type, 'daily' AS schedule_type,
           (paid_at + INTERVAL 7 HOUR)::DATE AS run_date, payment_id AS row_id, amount
    FROM (SELECT DISTINCT * FROM payments)
    UNION ALL
    SELECT 'cust_loss', 'weekly', date_trunc('week', booked_at + INTERVAL 2 DAY)::DATE + 5,
           customer_id, amount
    FROM losses
    UNION ALL
    SELECT 'cust_loss', 'monthly', last_day(booked_at) + 1, customer_id, amount FROM losses
)
SELECT report_type, schedule_type, run_date, count(DISTINCT row_id) AS record_count,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM reported
WHERE run_date IS NOT NULL
GROUP BY ALL
