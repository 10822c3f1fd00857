-- The payments that hold a sampling point: 2,500.00 into each month's money, then every 5,000.00.
WITH summed AS (
    SELECT (date_trunc('month', paid_at) + INTERVAL 1 MONTH)::DATE AS run_date, payment_id, amount,
           (sum(amount) OVER (PARTITION BY run_date ORDER BY paid_at, payment_id))::DECIMAL(22, 2)
               AS running_amount
    FROM (SELECT DISTINCT * FROM payments)
    WHERE status = 'settled' AND amount > 0 AND paid_at IS NOT NULL
)
SELECT *, ((running_amount + 2500) * 100)::BIGINT // 500000
          - ((running_amount - amount + 2500) * 100)::BIGINT // 500000 AS hits
FROM summed
WHERE hits > 0
