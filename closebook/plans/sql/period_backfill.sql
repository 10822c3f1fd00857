-- Each claim transaction's run under every schedule, for the runs in a range.
WITH booked AS (SELECT DISTINCT txn_id, booked_at FROM claim_transactions),
tagged AS (
    SELECT 'daily' AS schedule_type, *, booked_at::DATE + (hour(booked_at) >= 17)::INT AS run_date
    FROM booked
    UNION ALL
    SELECT 'weekly', *, date_trunc('week', booked_at + INTERVAL 2 DAY)::DATE + 5 FROM booked
    UNION ALL
    SELECT 'monthly', *, (date_trunc('month', booked_at) + INTERVAL 1 MONTH)::DATE FROM booked
)
SELECT * FROM tagged WHERE run_date BETWEEN '2023-02-01' AND '2024-12-28'
