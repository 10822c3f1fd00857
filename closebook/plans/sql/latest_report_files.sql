-- The request that wrote each report file last.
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
)
SELECT environment,
       'Acme_' || report_type || '_' || schedule_type || '_Report_'
           || strftime(run_date, '%m%d%Y') || '.xlsx' AS file_name,
       run_date, first(request_id ORDER BY submitted_at DESC, request_id DESC) AS request_id,
       count(*) - 1 AS overwritten
FROM valid
GROUP BY environment, file_name, run_date
