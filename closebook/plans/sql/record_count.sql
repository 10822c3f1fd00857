-- The size of every run of both reports, 0 for an empty one.
WITH days AS (
    SELECT unnest(generate_series(DATE '2023-01-01', DATE '2025-02-01', INTERVAL 1 DAY))::DATE
        AS run_date
),
runs AS (
    SELECT *,
           CASE schedule_type
               WHEN 'daily' THEN run_date - INTERVAL 7 HOUR
               WHEN 'weekly' THEN run_date - (dayofweek(run_date) + 1)::INT
               ELSE date_trunc('month', run_date) - INTERVAL 1 MONTH END AS start_time,
           start_time + CASE schedule_type
               WHEN 'daily' THEN INTERVAL 1 DAY
               WHEN 'weekly' THEN INTERVAL 7 DAY
               ELSE INTERVAL 1 MONTH END AS end_exclusive
    FROM (SELECT unnest(['daily', 'weekly', 'monthly']) AS schedule_type, run_date FROM days)
    WHERE run_date = end_exclusive::DATE
),
losses AS (
    SELECT t.*, c.customer_id
    FROM (SELECT DISTINCT * FROM claim_transactions) t
    JOIN claims c USING (claim_id)
    WHERE booked_at IS NOT NULL AND customer_id IS NOT NULL
)
SELECT 'payment' AS report_type, schedule_type, run_date, count(DISTINCT payment_id) AS record_count
FROM runs
LEFT JOIN payments ON paid_at >= start_time AND paid_at < end_exclusive
GROUP BY ALL
UNION ALL
SELECT 'cust_loss', schedule_type, run_date, count(DISTINCT customer_id)
FROM runs
LEFT JOIN losses ON booked_at >= start_time AND booked_at < end_exclusive
GROUP BY ALL
