-- Every payment in its daily run, and whether it was loaded after the run closed.
SELECT payment_id, paid_at::DATE + (hour(paid_at) >= 17)::INT AS run_date,
       paid_at, customer_id, customer_name, amount,
       loaded_at >= timezone('America/Chicago', run_date + INTERVAL 17 HOUR) AS late
FROM (SELECT DISTINCT * FROM payments)
LEFT JOIN policyholders USING (customer_id)
WHERE paid_at IS NOT NULL
