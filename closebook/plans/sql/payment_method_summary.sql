-- Every weekly payment run by method.
WITH summed AS (
    SELECT date_trunc('week', paid_at + INTERVAL 2 DAY)::DATE + 5 AS run_date,
           coalesce(nullif(lower(trim(pay_method, ' ')), ''), 'unknown') AS pay_method,
           count(*) AS payment_count, count(DISTINCT customer_id) AS payers,
           coalesce(sum(amount) FILTER (status = 'settled' AND amount > 0), 0)::DECIMAL(22, 2)
               AS collected,
           coalesce(sum(amount) FILTER (status = 'settled' AND amount < 0), 0)::DECIMAL(22, 2)
               AS refunded,
           coalesce(sum(amount) FILTER (status = 'failed'), 0)::DECIMAL(22, 2) AS failed_amount,
           coalesce(sum(amount) FILTER (status = 'pending'), 0)::DECIMAL(22, 2) AS pending_amount
    FROM (SELECT DISTINCT * FROM payments)
    WHERE paid_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, collected / nullif(sum(collected) OVER (PARTITION BY run_date), 0) AS collected_share
FROM summed
