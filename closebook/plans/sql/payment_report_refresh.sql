-- Each daily payment run's size, and whether a load from December 2024 on touched it.
SELECT 'daily' AS schedule_type, paid_at::DATE + (hour(paid_at) >= 17)::INT AS run_date,
       count(*) AS record_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount,
       1 + (max(loaded_at) >= TIMESTAMPTZ '2024-12-01 00:00:00+00')::INT AS refresh_no
FROM (SELECT DISTINCT * FROM payments)
WHERE paid_at IS NOT NULL
GROUP BY ALL
