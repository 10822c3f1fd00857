-- Customers with a loss in December 2023, and their total at its end.
WITH losses AS (
    SELECT t.*, c.customer_id
    FROM (SELECT DISTINCT * FROM claim_transactions) t
    JOIN claims c USING (claim_id)
    WHERE booked_at IS NOT NULL AND customer_id IS NOT NULL
)
SELECT customer_id,
       count(*) FILTER (booked_at >= '2023-12-01') AS period_losses,
       coalesce(sum(amount) FILTER (booked_at >= '2023-12-01'), 0)::DECIMAL(22, 2) AS period_amount,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS to_date_amount
FROM losses
WHERE booked_at < '2024-01-01'
GROUP BY customer_id
HAVING period_losses > 0
