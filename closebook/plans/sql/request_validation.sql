-- Each request's verdict, with the environment and run date of the valid ones.
WITH dated AS (
    SELECT *, timezone('America/Chicago', submitted_at) AS clock,
           CASE WHEN coalesce(odate, '') = '' THEN clock::DATE
                WHEN regexp_full_match(odate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     AND odate NOT LIKE '0000%' THEN TRY_CAST(odate AS DATE) END AS run_date
    FROM report_requests
)
SELECT request_id,
       CASE WHEN environment NOT IN ('dev', 'prod') THEN 'bad_environment'
            WHEN coalesce(report_type, '') NOT IN ('payment', 'cust_loss') THEN 'bad_report'
            WHEN coalesce(schedule_type, '') NOT IN ('daily', 'weekly', 'monthly')
                THEN 'bad_schedule'
            WHEN run_date IS NULL THEN 'bad_date'
            ELSE 'ok' END AS verdict,
       CASE WHEN verdict = 'ok' THEN coalesce(environment, 'dev') END AS environment,
       CASE WHEN verdict = 'ok' THEN run_date END AS run_date
FROM dated
