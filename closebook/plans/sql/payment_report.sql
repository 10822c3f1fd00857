-- The payments of March 2024, with the payer's name.
SELECT payment_id, paid_at, customer_id, customer_name, amount, status
FROM (SELECT DISTINCT * FROM payments)
LEFT JOIN policyholders USING (customer_id)
WHERE paid_at >= '2024-03-01' AND paid_at < '2024-04-01'
