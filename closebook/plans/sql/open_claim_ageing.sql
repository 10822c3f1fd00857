-- Open claims and their reserves by age, at every weekly run.
WITH runs AS (
    SELECT unnest(generate_series(DATE '2023-01-07', DATE '2025-01-04', INTERVAL 7 DAY))::DATE
        AS run_date
),
open_claims AS (
    SELECT run_date, c.claim_id, run_date - reported_at::DATE AS age
    FROM runs
    JOIN claims c ON reported_at < run_date
    LEFT JOIN (FROM claim_statuses WHERE status IS NOT NULL) s
        ON s.claim_id = c.claim_id AND changed_at < run_date
    GROUP BY ALL
    HAVING first(status ORDER BY changed_at DESC, status_id DESC) IS DISTINCT FROM 'closed'
)
SELECT run_date,
       CASE WHEN age <= 30 THEN '1-30' WHEN age <= 90 THEN '31-90'
            WHEN age <= 180 THEN '91-180' ELSE '181+' END AS age_band,
       count(DISTINCT o.claim_id) AS open_claims,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS reserved
FROM open_claims o
LEFT JOIN (SELECT DISTINCT * FROM claim_transactions WHERE kind = 'reserve') t
    ON t.claim_id = o.claim_id AND booked_at < run_date
GROUP BY ALL
