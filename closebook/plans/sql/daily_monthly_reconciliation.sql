-- Each month's settled money by calendar and by daily runs.
WITH paid AS (
    SELECT amount, date_trunc('month', paid_at)::DATE AS paid_month,
           date_trunc('month', paid_at::DATE + (hour(paid_at) >= 17)::INT)::DATE AS run_month,
           CASE WHEN paid_at::DATE = last_day(paid_at) AND hour(paid_at) >= 17 THEN amount END
               AS carried
    FROM (SELECT DISTINCT * FROM payments)
    WHERE status = 'settled' AND paid_at IS NOT NULL
),
by_calendar AS (
    SELECT paid_month AS month_start, sum(amount) AS amount, sum(carried) AS carried
    FROM paid
    GROUP BY ALL
),
by_runs AS (
    SELECT run_month AS month_start, sum(amount) AS amount, sum(carried) AS carried
    FROM paid
    GROUP BY ALL
)
SELECT month_start,
       coalesce(by_calendar.amount, 0)::DECIMAL(22, 2) AS monthly_amount,
       coalesce(by_runs.amount, 0)::DECIMAL(22, 2) AS daily_amount,
       coalesce(by_runs.carried, 0)::DECIMAL(22, 2) AS carried_in,
       coalesce(by_calendar.carried, 0)::DECIMAL(22, 2) AS carried_out
FROM by_calendar
FULL JOIN by_runs USING (month_start)
