-- Each request's clock, moved to its run date if it names one.
WITH dated AS (
    SELECT *, timezone('America/Chicago', submitted_at) AS clock,
           CASE WHEN coalesce(odate, '') = '' THEN clock::DATE
                WHEN regexp_full_match(odate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     AND odate NOT LIKE '0000%' THEN TRY_CAST(odate AS DATE) END AS run_date
    FROM report_requests
)
SELECT request_id,
       CASE WHEN coalesce(odate, '') = '' THEN 'clock'
            WHEN run_date IS NULL THEN 'invalid'
            ELSE 'overridden' END AS outcome,
       run_date + clock::TIME AS run_at
FROM dated
