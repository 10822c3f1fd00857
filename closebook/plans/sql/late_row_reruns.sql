-- The delivered runs that closed before some of their rows were loaded.
WITH paid AS (
    SELECT *, paid_at::DATE + (hour(paid_at) >= 17)::INT AS run_date
    FROM (SELECT DISTINCT * FROM payments)
),
waited AS (
    SELECT amount, loaded_at,
           unnest(generate_series(booked_at::DATE + 1, timezone('America/Chicago', loaded_at),
                                  INTERVAL 1 DAY))::DATE AS run_date
    FROM (SELECT DISTINCT * FROM claim_transactions)
),
missed AS (
    SELECT 'payment' AS report_type, 'daily' AS schedule_type, run_date, amount, loaded_at
    FROM paid
    WHERE loaded_at >= timezone('America/Chicago', run_date + INTERVAL 17 HOUR)
    UNION ALL
    SELECT 'cust_loss', 'weekly', run_date, amount, loaded_at FROM waited WHERE isodow(run_date) = 6
    UNION ALL
    SELECT 'cust_loss', 'monthly', run_date, amount, loaded_at FROM waited WHERE day(run_date) = 1
)
SELECT report_type, schedule_type, run_date, count(*) AS missed_rows,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS missed_amount,
       timezone('America/Chicago', max(loaded_at)) AS complete_at
FROM missed
GROUP BY ALL
