-- The payments of each payment request's period that were loaded before it, and after it.
WITH dated AS (
    SELECT *, timezone('America/Chicago', submitted_at) AS clock,
           CASE WHEN coalesce(odate, '') = '' THEN clock::DATE
                WHEN regexp_full_match(odate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     AND odate NOT LIKE '0000%' THEN TRY_CAST(odate AS DATE) END AS run_date
    FROM report_requests
),
valid AS (
    SELECT * REPLACE (coalesce(environment, 'dev') AS environment)
    FROM dated
    WHERE coalesce(environment, 'dev') IN ('dev', 'prod')
      AND report_type IN ('payment', 'cust_loss')
      AND schedule_type IN ('daily', 'weekly', 'monthly')
      AND run_date IS NOT NULL
),
asked AS (
    SELECT *,
           CASE schedule_type
               WHEN 'daily' THEN run_date - INTERVAL 7 HOUR
               WHEN 'weekly' THEN run_date - (dayofweek(run_date) + 1)::INT
               ELSE date_trunc('month', run_date) - INTERVAL 1 MONTH END AS start_time,
           start_time + CASE schedule_type
               WHEN 'daily' THEN INTERVAL 1 DAY
               WHEN 'weekly' THEN INTERVAL 7 DAY
               ELSE INTERVAL 1 MONTH END AS end_exclusive
    FROM valid
    WHERE report_type = 'payment'
)
SELECT request_id, run_date, clock < end_exclusive AS period_open,
       count(*) FILTER (loaded_at <= submitted_at) AS seen_count,
       count(*) FILTER (loaded_at > submitted_at) AS missed_count,
       coalesce(sum(amount) FILTER (loaded_at > submitted_at), 0)::DECIMAL(22, 2) AS missed_amount
FROM asked
LEFT JOIN (SELECT DISTINCT * FROM payments) ON paid_at >= start_time AND paid_at < end_exclusive
GROUP BY ALL
