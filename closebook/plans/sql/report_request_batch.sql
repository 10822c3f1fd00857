-- The size of the report that each valid request asks for.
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
bounded AS (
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
),
losses AS (
    SELECT t.*, c.customer_id
    FROM (SELECT DISTINCT * FROM claim_transactions) t
    JOIN claims c USING (claim_id)
    WHERE booked_at IS NOT NULL AND customer_id IS NOT NULL
),
reported AS (
    SELECT 'payment' AS report, payment_id AS id, paid_at AS moment FROM payments
    UNION ALL
    SELECT 'cust_loss', customer_id, booked_at FROM losses
),
sizes AS (
    SELECT report AS report_type, start_time, end_exclusive, count(DISTINCT id) AS records
    FROM (SELECT DISTINCT start_time, end_exclusive FROM bounded)
    JOIN reported ON moment >= start_time AND moment < end_exclusive
    GROUP BY ALL
)
SELECT request_id, report_type, schedule_type, run_date, start_time,
       coalesce(records, 0) AS record_count
FROM bounded
LEFT JOIN sizes USING (report_type, start_time, end_exclusive)
