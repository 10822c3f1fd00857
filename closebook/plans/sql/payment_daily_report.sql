-- The payments of the daily run of 2024-01-15, with the payer's name.
SELECT payment_id, paid_at, customer_id, customer_name, amount, status
FROM (SELECT DISTINCT * FROM payments)
LEFT JOIN policyholders USING (customer_id)
WHERE paid_at >= '2024-01-14 17:00:00' AND paid_at < '2024-01-15 17:00:00'
