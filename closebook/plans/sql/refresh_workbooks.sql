-- Each monthly payment run as the first refresh of a folder finds it, at 5,000 rows a file.
SELECT last_day(paid_at) + 1 AS run_date, 'new' AS found,
       count(DISTINCT payment_id) AS record_count, ((record_count + 4999) // 5000)::INT AS parts
FROM payments
WHERE paid_at IS NOT NULL
GROUP BY run_date
