-- Booked losses against the premium earned day by day, per monthly run and territory.
WITH entries AS (
    SELECT customer_id,
           unnest(range(term_start, least(term_end, cancelled_on), INTERVAL 1 DAY)) AS moment,
           premium::DOUBLE / (term_end - term_start) AS earned, NULL AS amount
    FROM policies
    WHERE term_start < term_end
    UNION ALL
    SELECT customer_id, booked_at, NULL, amount
    FROM (SELECT DISTINCT * FROM claim_transactions)
    LEFT JOIN claims USING (claim_id)
)
SELECT (date_trunc('month', moment) + INTERVAL 1 MONTH)::DATE AS run_date,
       coalesce(territory, 'unknown') AS territory,
       coalesce(fsum(earned), 0) AS earned_premium,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS loss_amount,
       CASE WHEN earned_premium >= 0.01 THEN loss_amount / earned_premium END AS loss_ratio
FROM entries
LEFT JOIN policyholders USING (customer_id)
WHERE moment >= '2023-01-01' AND moment < '2025-01-01'
GROUP BY 1, 2
