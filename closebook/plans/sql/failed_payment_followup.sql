-- Each failed payment with the first settled one that made it good within 14 days.
WITH paid AS (
    SELECT *, paid_at::DATE + (hour(paid_at) >= 17)::INT AS run_date
    FROM (SELECT DISTINCT * FROM payments)
    WHERE paid_at IS NOT NULL
)
SELECT f.payment_id, f.customer_id, f.amount, f.run_date, s.payment_id AS recovery_payment_id,
       s.paid_at AS recovered_at, (s.run_date - f.run_date)::INT AS runs_later
FROM (FROM paid WHERE status = 'failed') f
LEFT JOIN (FROM paid WHERE status = 'settled') s
    ON s.customer_id = f.customer_id AND s.amount = f.amount
    AND s.paid_at > f.paid_at AND s.paid_at <= f.paid_at + INTERVAL 14 DAY
QUALIFY row_number() OVER (PARTITION BY f.payment_id ORDER BY s.paid_at, s.payment_id) = 1
