-- Each daily run's settled payments loaded before 18:00, and after.
WITH paid AS (
    SELECT amount, paid_at::DATE + (hour(paid_at) >= 17)::INT AS run_date,
           loaded_at < timezone('America/Chicago', run_date + INTERVAL 18 HOUR) AS timely
    FROM (SELECT DISTINCT * FROM payments)
    WHERE status = 'settled' AND paid_at IS NOT NULL
)
SELECT run_date, count(*) FILTER (timely) AS timely_count,
       coalesce(sum(amount) FILTER (timely), 0)::DECIMAL(22, 2) AS timely_amount,
       count(*) FILTER (NOT timely) AS late_count,
       coalesce(sum(amount) FILTER (NOT timely), 0)::DECIMAL(22, 2) AS late_amount
FROM paid
GROUP BY run_date
