-- Each claim's status and money at 2024-07-01 00:00.
WITH statuses AS (
    SELECT claim_id, first(status ORDER BY changed_at DESC, status_id DESC) AS latest
    FROM claim_statuses
    WHERE changed_at < '2024-07-01' AND status IS NOT NULL
    GROUP BY claim_id
)
SELECT claim_id, customer_id, coalesce(latest, 'unknown') AS status,
       coalesce(sum(amount) FILTER (kind = 'payment'), 0)::DECIMAL(22, 2) AS paid,
       coalesce(sum(amount) FILTER (kind = 'reserve'), 0)::DECIMAL(22, 2) AS reserved,
       coalesce(sum(amount) FILTER (kind = 'recovery'), 0)::DECIMAL(22, 2) AS recovered,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS incurred,
       max(booked_at) AS last_booked_at
FROM claims
LEFT JOIN statuses USING (claim_id)
LEFT JOIN (SELECT DISTINCT * FROM claim_transactions WHERE booked_at < '2024-07-01')
    USING (claim_id)
WHERE reported_at < '2024-07-01'
GROUP BY ALL
