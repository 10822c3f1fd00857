-- Due production runs without a request made after their period closed.
WITH dated AS (
    SELECT *, timezone('America/Chicago', submitted_at) AS clock,
           CASE WHEN coalesce(odate, '') = '' THEN clock::DATE
                WHEN regexp_full_match(odate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     AND odate NOT LIKE '0000%' THEN TRY_CAST(odate AS DATE) END AS run_date
    FROM report_requests
),
made AS (
    SELECT *,
           CASE schedule_type
               WHEN 'daily' THEN run_date - INTERVAL 7 HOUR
               WHEN 'weekly' THEN run_date - (dayofweek(run_date) + 1)::INT
               ELSE date_trunc('month', run_date) - INTERVAL 1 MONTH END AS start_time,
           start_time + CASE schedule_type
               WHEN 'daily' THEN INTERVAL 1 DAY
               WHEN 'weekly' THEN INTERVAL 7 DAY
               ELSE INTERVAL 1 MONTH END AS end_exclusive
    FROM dated
    WHERE environment = 'prod'
),
days AS (
    SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE
        AS due_date
),
due AS (
    SELECT 'payment' AS report_type, 'daily' AS schedule_type, due_date FROM days
    UNION ALL
    SELECT 'cust_loss', 'weekly', due_date FROM days WHERE isodow(due_date) = 6
    UNION ALL
    SELECT 'cust_loss', 'monthly', due_date FROM days WHERE day(due_date) = 1
)
SELECT report_type, schedule_type, due_date AS run_date, count(request_id) AS early_requests
FROM due
LEFT JOIN (SELECT *, end_exclusive::DATE AS due_date FROM made)
    USING (report_type, schedule_type, due_date)
GROUP BY report_type, schedule_type, due_date
HAVING count(*) FILTER (clock >= end_exclusive) = 0
