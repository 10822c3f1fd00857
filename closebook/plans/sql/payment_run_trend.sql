-- Each daily settled total beside earlier ones.
WITH totals AS (
    SELECT paid_at::DATE + (hour(paid_at) >= 17)::INT AS day, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM payments)
    WHERE status = 'settled' AND paid_at IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS run_date
    FROM totals
)
SELECT run_date, coalesce(sum(amount) FILTER (day = run_date), 0)::DECIMAL(22, 2) AS total_amount,
       CASE WHEN run_date - 7 >= min(day)
            THEN coalesce(sum(amount) FILTER (day = run_date - 7), 0)::DECIMAL(22, 2)
       END AS week_ago_amount,
       total_amount / nullif(week_ago_amount, 0) AS week_ratio,
       coalesce(sum(amount) FILTER (day > run_date - 7), 0)::DECIMAL(22, 2) AS trailing_amount,
       coalesce(sum(amount) FILTER (day >= date_trunc('month', run_date)), 0)::DECIMAL(22, 2)
           AS month_to_date
FROM runs
JOIN totals ON day <= run_date
GROUP BY run_date
