-- Each claim's newest status entry.
SELECT claim_id, status_id, status, changed_at,
       min(changed_at) OVER (PARTITION BY claim_id) AS first_changed_at,
       date_trunc('week', changed_at + INTERVAL 2 DAY)::DATE + 5 AS run_date
FROM claim_statuses
WHERE claim_id IS NOT NULL AND status IS NOT NULL AND changed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY changed_at DESC, status_id DESC) = 1
