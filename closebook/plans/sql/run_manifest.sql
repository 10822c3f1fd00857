-- File name, labels, subject and recipients of each valid request.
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
SELECT request_id,
       'Acme_' || report_type || '_' || schedule_type || '_Report_'
           || strftime(run_date, '%m%d%Y') || '.xlsx' AS file_name,
       strftime(run_date + clock::TIME, '%Y-%m-%d @ %H:%M %p') AS run_label,
       strftime(run_date, '%B %Y') AS month_label,
       CASE report_type || ' ' || schedule_type
           WHEN 'payment daily' THEN strftime(run_date, '%m%d%Y : Acme Daily Payment Report')
           WHEN 'cust_loss weekly'
               THEN strftime(run_date, 'Acme Weekly Customer loss PIT Report - %m%d%Y')
           WHEN 'cust_loss monthly'
               THEN strftime(run_date, 'Acme Monthly Customer loss PIT Report - %m%d%Y')
       END AS subject,
       subject IS NOT NULL AS deliver,
       CASE WHEN email_list IS NULL THEN email
            ELSE coalesce(array_to_string(email_list, ','), '') END AS recipients
FROM valid
LEFT JOIN report_settings USING (environment)
