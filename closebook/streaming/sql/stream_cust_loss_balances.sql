-- Every customer's losses and reserve to date.
WITH losses AS (
    SELECT t.*, c.customer_id
    FROM (SELECT DISTINCT * FROM claim_transactions) t
    JOIN claims c USING (claim_id)
    WHERE booked_at IS NOT NULL AND customer_id IS NOT NULL
)
SELECT customer_id, count(*) AS losses, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS to_date_amount,
       coalesce(sum(amount) FILTER (kind = 'reserve'), 0)::DECIMAL(22, 2) AS reserved,
       max(booked_at) AS last_booked_at
FROM losses
GROUP BY customer_id
