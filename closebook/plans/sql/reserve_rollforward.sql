-- Each coverage's reserve from one monthly run to the next.
WITH moves AS (
    SELECT coalesce(typecode, 'unknown') AS typecode, amount,
           (date_trunc('month', booked_at) + INTERVAL 1 MONTH)::DATE AS booked_run
    FROM (SELECT DISTINCT * FROM claim_transactions)
    LEFT JOIN coverage_types USING (coverage_type_id)
    WHERE kind = 'reserve' AND booked_at IS NOT NULL
),
runs AS (
    SELECT unnest(generate_series(min(booked_run), max(booked_run), INTERVAL 1 MONTH))::DATE
        AS run_date
    FROM moves
)
SELECT typecode, run_date,
       coalesce(sum(amount) FILTER (booked_run < run_date), 0)::DECIMAL(22, 2) AS opening,
       coalesce(sum(amount) FILTER (booked_run = run_date AND amount > 0), 0)::DECIMAL(22, 2)
           AS raised,
       coalesce(sum(amount) FILTER (booked_run = run_date AND amount < 0), 0)::DECIMAL(22, 2)
           AS released,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS closing
FROM runs
JOIN moves ON booked_run <= run_date
GROUP BY ALL
