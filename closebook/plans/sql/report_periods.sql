-- The three periods of each request's run date.
WITH dated AS (
    SELECT *, timezone('America/Chicago', submitted_at) AS clock,
           CASE WHEN coalesce(odate, '') = '' THEN clock::DATE
                WHEN regexp_full_match(odate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     AND odate NOT LIKE '0000%' THEN TRY_CAST(odate AS DATE) END AS run_date
    FROM report_requests
),
bounded AS (
    SELECT *,
           CASE period_type
               WHEN 'daily' THEN run_date - INTERVAL 7 HOUR
               WHEN 'weekly' THEN run_date - (dayofweek(run_date) + 1)::INT
               ELSE date_trunc('month', run_date) - INTERVAL 1 MONTH END AS start_time,
           start_time + CASE period_type
               WHEN 'daily' THEN INTERVAL 1 DAY
               WHEN 'weekly' THEN INTERVAL 7 DAY
               ELSE INTERVAL 1 MONTH END AS end_exclusive
    FROM (SELECT *, unnest(['daily', 'weekly', 'monthly']) AS period_type FROM dated)
    WHERE run_date IS NOT NULL
)
SELECT request_id, period_type, run_date, start_time,
       end_exclusive - INTERVAL 1 SECOND AS end_time, end_exclusive,
       floor((epoch(timezone('America/Chicago', end_exclusive))
           - epoch(timezone('America/Chicago', start_time))) / 3600)::INT AS real_hours
FROM bounded
