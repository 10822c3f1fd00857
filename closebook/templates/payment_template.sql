-- Every payment made in the period, whatever its status, with the payer's name.
-- The end token is the period's last whole second; adding one keeps the rows within it.
-- Adaptive execution splits a fleet customer's side of the join over many tasks.
WITH paid AS (
    SELECT DISTINCT payment_id, paid_at, customer_id, amount, status
    FROM payments
    WHERE paid_at >= TIMESTAMP_NTZ '#start_time#'
      AND paid_at < TIMESTAMP_NTZ '#end_time#' + INTERVAL 1 SECOND
)
SELECT payment_id, paid_at, customer_id, customer_name, amount, status
FROM paid
LEFT JOIN policyholders USING (customer_id)
ORDER BY paid_at, payment_id;
