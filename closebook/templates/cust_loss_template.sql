-- Customers with a loss booked in the period, and their total at that point in time.
-- The end token is the period's last whole second; adding one keeps the rows within it.
WITH booked AS (
    SELECT DISTINCT txn_id, claim_id, amount, booked_at >= TIMESTAMP_NTZ '#start_time#' AS in_period
    FROM claim_transactions
    WHERE booked_at < TIMESTAMP_NTZ '#end_time#' + INTERVAL 1 SECOND
),
-- One row per claim before the join, so that a claim with very many transactions cannot skew it.
per_claim AS (
    SELECT claim_id,
           count_if(in_period) AS period_losses,
           sum(amount) FILTER (WHERE in_period) AS period_amount,
           sum(amount) AS to_date_amount
    FROM booked
    GROUP BY claim_id
),
per_customer AS (
    SELECT customer_id,
           sum(period_losses) AS period_losses,
           CAST(coalesce(sum(period_amount), 0) AS DECIMAL(22, 2)) AS period_amount,
           CAST(coalesce(sum(to_date_amount), 0) AS DECIMAL(22, 2)) AS to_date_amount
    FROM per_claim
    JOIN claims USING (claim_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT * FROM per_customer WHERE period_losses > 0 ORDER BY customer_id;
