-- The control totals of each monthly payment workbook, at 5,000 rows a file.
WITH numbered AS (
    SELECT *, (date_trunc('month', paid_at) + INTERVAL 1 MONTH)::DATE AS run_date,
           row_number() OVER (PARTITION BY run_date ORDER BY paid_at, payment_id) AS row_no
    FROM (SELECT DISTINCT * FROM payments)
    WHERE paid_at IS NOT NULL
),
dealt AS (
    SELECT run_date, ((row_no - 1) // 5000 + 1)::INT AS part, row_no, payment_id, amount
    FROM numbered
    UNION ALL
    SELECT DATE '2025-02-01', 1, NULL, NULL, NULL
)
SELECT run_date, part,
       'Acme_payment_monthly_Report_' || strftime(run_date, '%m%d%Y')
           || CASE WHEN part > 1 THEN '_' || part ELSE '' END || '.xlsx' AS file_name,
       count(row_no) AS record_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount,
       arg_min(payment_id, row_no) AS first_payment_id,
       arg_max(payment_id, row_no) AS last_payment_id
FROM dealt
GROUP BY run_date, part
