-- Settled charges within ten minutes of the one before, on the same policy and amount.
WITH charges AS (
    SELECT *, paid_at::DATE + (hour(paid_at) >= 17)::INT AS run_date
    FROM (SELECT DISTINCT * FROM payments)
    WHERE status = 'settled' AND amount > 0 AND policy_id IS NOT NULL AND paid_at IS NOT NULL
)
SELECT payment_id, lag(payment_id) OVER in_order AS previous_payment_id, policy_id, paid_at, amount,
       run_date, run_date <> lag(run_date) OVER in_order AS crosses_cutoff
FROM charges
WINDOW in_order AS (PARTITION BY policy_id, amount ORDER BY paid_at, payment_id)
QUALIFY paid_at <= lag(paid_at) OVER in_order + INTERVAL 10 MINUTE
