-- Every payment in its daily run, with the payer's name.
SELECT paid_at::DATE + (hour(paid_at) >= 17)::INT AS run_date,
       payment_id, paid_at, customer_id, customer_name, amount, status
FROM (SELECT DISTINCT * FROM payments)
LEFT JOIN policyholders USING (customer_id)
WHERE paid_at IS NOT NULL
