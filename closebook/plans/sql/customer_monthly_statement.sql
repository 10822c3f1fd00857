-- Payments and losses per customer and monthly run, with totals to date.
WITH losses AS (
    SELECT t.*, c.customer_id
    FROM (SELECT DISTINCT * FROM claim_transactions) t
    JOIN claims c USING (claim_id)
    WHERE booked_at IS NOT NULL AND customer_id IS NOT NULL
),
entries AS (
    SELECT customer_id, paid_at AS moment, amount AS paid, NULL AS lost
    FROM (SELECT DISTINCT * FROM payments)
    WHERE status = 'settled' AND customer_id IS NOT NULL AND paid_at IS NOT NULL
    UNION ALL
    SELECT customer_id, booked_at, NULL, amount FROM losses
),
monthly AS (
    SELECT customer_id, (date_trunc('month', moment) + INTERVAL 1 MONTH)::DATE AS run_date,
           coalesce(sum(paid), 0)::DECIMAL(22, 2) AS paid_amount,
           coalesce(sum(lost), 0)::DECIMAL(22, 2) AS loss_amount
    FROM entries
    GROUP BY ALL
)
SELECT *, (sum(paid_amount) OVER so_far)::DECIMAL(22, 2) AS paid_to_date,
       (sum(loss_amount) OVER so_far)::DECIMAL(22, 2) AS loss_to_date,
       (paid_to_date - loss_to_date)::DECIMAL(22, 2) AS net_to_date
FROM monthly
WINDOW so_far AS (PARTITION BY customer_id ORDER BY run_date)
