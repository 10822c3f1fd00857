-- Where two years of monthly runs disagree with templates that take only settled payments, end at
-- the last whole second, leave an empty sum null, and give losses without a customer a row.
WITH runs AS (
    SELECT closes::DATE AS run_date, closes - INTERVAL 1 MONTH AS start_time,
           closes - INTERVAL 1 SECOND AS end_time
    FROM generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) t(closes)
),
paid AS (SELECT DISTINCT * FROM payments),
losses AS (
    SELECT customer_id, booked_at, amount
    FROM (SELECT DISTINCT * FROM claim_transactions)
    LEFT JOIN claims USING (claim_id)
),
old_rows AS (
    SELECT 'payment' AS report_type, run_date, payment_id AS row_id, amount, customer_id, paid_at,
           NULL AS to_date_amount
    FROM paid JOIN runs ON paid_at BETWEEN start_time AND end_time
    WHERE status = 'settled'
    UNION ALL
    SELECT 'cust_loss', run_date, customer_id, sum(amount) FILTER (booked_at >= start_time), NULL,
           NULL, sum(amount)
    FROM losses JOIN runs ON booked_at <= end_time
    GROUP BY run_date, customer_id
    HAVING bool_or(booked_at >= start_time)
),
new_rows AS (
    SELECT 'payment' AS report_type, run_date, payment_id AS row_id, amount, customer_id, paid_at,
           NULL AS to_date_amount
    FROM paid JOIN runs ON paid_at >= start_time AND paid_at < run_date
    UNION ALL
    SELECT 'cust_loss', run_date, customer_id,
           coalesce(sum(amount) FILTER (booked_at >= start_time), 0), NULL, NULL,
           coalesce(sum(amount), 0)
    FROM losses JOIN runs ON booked_at < run_date
    WHERE customer_id IS NOT NULL
    GROUP BY run_date, customer_id
    HAVING bool_or(booked_at >= start_time)
),
matched AS (
    SELECT coalesce(o.report_type, n.report_type) AS report_type,
           coalesce(o.run_date, n.run_date) AS run_date, coalesce(o.row_id, n.row_id) AS row_id,
           CASE WHEN n.run_date IS NULL THEN 'old_only'
                WHEN o.run_date IS NULL THEN 'new_only'
                ELSE 'differs' END AS verdict,
           CASE WHEN verdict = 'differs' THEN concat_ws(',',
               if(o.amount IS DISTINCT FROM n.amount, 'amount', NULL),
               if(o.customer_id IS DISTINCT FROM n.customer_id, 'customer_id', NULL),
               if(o.paid_at IS DISTINCT FROM n.paid_at, 'paid_at', NULL),
               if(o.to_date_amount IS DISTINCT FROM n.to_date_amount, 'to_date_amount', NULL)
           ) END AS changed_columns,
           o.amount::DECIMAL(22, 2) AS old_amount, n.amount::DECIMAL(22, 2) AS new_amount
    FROM old_rows o
    FULL JOIN new_rows n ON o.report_type = n.report_type AND o.run_date = n.run_date
                        AND o.row_id IS NOT DISTINCT FROM n.row_id
)
SELECT * FROM matched
WHERE changed_columns IS DISTINCT FROM ''
  AND report_type || '_template.sql' IN (SELECT file_name FROM source_templates)
