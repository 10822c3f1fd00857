-- The raw payment rows of three runs, and whether an inclusive whole-second end keeps them.
WITH periods(schedule_type, start_time, end_exclusive) AS (
    VALUES ('daily', TIMESTAMP '2024-01-14 17:00:00', TIMESTAMP '2024-01-15 17:00:00'),
           ('weekly', TIMESTAMP '2024-01-13', TIMESTAMP '2024-01-20'),
           ('monthly', TIMESTAMP '2024-02-01', TIMESTAMP '2024-03-01')
)
SELECT schedule_type, payment_id, paid_at, amount,
       paid_at <= end_exclusive - INTERVAL 1 SECOND AS within_closed
FROM payments
JOIN periods ON paid_at >= start_time AND paid_at < end_exclusive
