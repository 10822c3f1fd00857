-- The weekly runs in which a claim's total rises to 10,000.00.
WITH booked AS (
    SELECT claim_id, customer_id, amount,
           date_trunc('week', booked_at + INTERVAL 2 DAY)::DATE + 5 AS run_date
    FROM (SELECT DISTINCT * FROM claim_transactions)
    JOIN claims USING (claim_id)
    WHERE booked_at IS NOT NULL
),
totals AS (
    SELECT r.*,
           coalesce(sum(amount) FILTER (b.run_date < r.run_date), 0)::DECIMAL(22, 2)
               AS previous_amount,
           coalesce(sum(amount), 0)::DECIMAL(22, 2) AS to_date_amount
    FROM (SELECT DISTINCT claim_id, run_date, customer_id FROM booked) r
    JOIN booked b ON b.claim_id = r.claim_id AND b.run_date <= r.run_date
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY claim_id ORDER BY run_date))::INT AS alert_no
FROM totals
WHERE previous_amount < 10000 AND to_date_amount >= 10000
