-- The six runs of 2024-05-15, each with its period, size, file and routing.
WITH losses AS (
    SELECT t.*, c.customer_id
    FROM (SELECT DISTINCT * FROM claim_transactions) t
    JOIN claims c USING (claim_id)
    WHERE booked_at IS NOT NULL AND customer_id IS NOT NULL
),
periods(schedule_type, start_time, end_exclusive) AS (
    VALUES ('daily', TIMESTAMP '2024-05-14 17:00:00', TIMESTAMP '2024-05-15 17:00:00'),
           ('weekly', TIMESTAMP '2024-05-11', TIMESTAMP '2024-05-18'),
           ('monthly', TIMESTAMP '2024-04-01', TIMESTAMP '2024-05-01')
),
reported AS (
    SELECT 'payment' AS report, payment_id AS id, paid_at AS moment FROM payments
    UNION ALL
    SELECT 'cust_loss', customer_id, booked_at FROM losses
)
SELECT report_type, schedule_type, start_time, end_exclusive - INTERVAL 1 SECOND AS end_time,
       (SELECT count(DISTINCT id) FROM reported
        WHERE report = report_type AND moment >= start_time AND moment < end_exclusive)
            AS record_count,
       'Acme_' || report_type || '_' || schedule_type || '_Report_05152024.xlsx' AS file_name,
       (report_type = 'payment') = (schedule_type = 'daily') AS deliver
FROM (SELECT unnest(['payment', 'cust_loss']) AS report_type, * FROM periods)
